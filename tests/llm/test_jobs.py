"""Jobs over stored tables, with their columns against plain Python."""

import hashlib
import re

from rillet.llm import jobs
from tests.llm.test_models import TEXT

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, own):
    digits = [int(c) for c in own if c in "0123456789"]
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in own.split("."))
            or kind == "phone" and 10 <= len(digits) <= 15)


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    texts = [TEXT, "🙂 " + TEXT[::-1], None, "", "call +1 (212) 555-0147 or +1 212 555 0148. a@b.example", "x " * 4000 + TEXT]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data_job(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(PATTERNS.items())
                       for m in re.finditer(pattern, text or "") if valid(kind, m[0]))
        row, names = rows[doc_id], [kind for *_, kind in spans]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [names.count(kind) for kind in PATTERNS]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
