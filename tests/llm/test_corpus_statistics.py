"""Phrases, token files and clusters against plain versions in Python."""

import hashlib
import os
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import clustering, jobs, phrases, tokens

# Made-up text: few words, so that phrases repeat.
ODD = [None, "", " \t ", ".,;", "A b\tC a  b c. a b", "x\x1fy \x01 x\x1fy", "É é a b a b", "a b " * 300, "a b c\n" * 40, "b" * 3000]


def plain_phrases(rows, least, most):
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        counts, n = Counter(), 0
        for own, text in rows:
            if (own or "und") != lang:
                continue
            folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(" ".join(words[k:k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
        found = {p: a for p, a in counts.items() if " " in p and a >= least}
        kept = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            if any(2 * b >= a and other != phrase and f" {phrase} " in f" {other} " for other, b in found.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                                 for l, r in [(counts[" ".join(words[:k])], counts[" ".join(words[k:])])])
            kept.append((-score, -a, phrase.encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("tasks,rows_at_once", [(1, 7), (8, 10_000)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, tasks, rows_at_once):
    rng = np.random.default_rng(5)
    words = ["the", "of", "New", "york", "city", "ab.", "x,", "ü", "end\n"]
    texts = [" ".join(rng.choice(words, 60, p=[.3, .2, .1, .1, .1, .05, .05, .05, .05])) for _ in range(60)] + ODD + ODD[4:6]
    rows = [((None, "en", "d e")[k % 3], t) for k, t in enumerate(texts)]
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 500)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long").repartition(6)
    settings = {"spark.sql.shuffle.partitions": tasks, "spark.sql.execution.arrow.maxRecordsPerBatch": rows_at_once}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = phrases.find_phrases(docs, least=3, most=40).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got)) == plain_phrases(rows, 3, 40)
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_suffixes_are_sent_in_small_parts(monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 7, raising=False)
    monkeypatch.setattr(phrases, "ROWS_AT_ONCE", 5, raising=False)
    words = [f"w{k * k % 11}" for k in range(60)]  # made-up words, with a break after each tenth
    pieces = [words[k:k + 10] for k in range(0, 60, 10)]
    docs = pa.RecordBatch.from_pydict({"text": [". ".join(map(" ".join, pieces))], "lang": ["en"]})
    sent = list(phrases._suffixes(iter([docs]), {"en": ["w1"]}))
    assert max(map(len, sent)) <= 5
    found = Counter()
    for row in pa.Table.from_batches(sent).to_pylist():
        found[row["pair"], row["third"]] += row["n"]
        assert row["named_by"] == 1 + row["pair"].startswith("w1 ") + (row["pair"] == "w1 w1")
    assert found == Counter((f"{a} {b}", c) for piece in pieces for a, b, c in zip(piece, piece[1:], [*piece[2:], ""]))


def test_byte_tokens_equal_the_tokenizer():
    own = tokens.ByteTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert own.width == 2
    parts = ["a", "Word", " ", "  ", "\n", "\t", ".", ",.", "'s", "½", "12", "é", "语言", "🙂", "\x1c", " ", " ", "\r\n", "<|endoftext|>", "!", "_"]
    rng = np.random.default_rng(3)
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        ids = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own(text), "<u2").tolist() == ids, repr(text)


def test_token_files_round_trip(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 2000)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_tokens(documents, str(tmp_path / "all"), file)
    back = sorted(tokens.read_tokens(spark, str(tmp_path / "all")).collect(), key=lambda r: r.start)
    encoder = tokens.ByteTokens(file).tokenizer
    expected = [(r.doc_id, np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
                for r in documents.collect()]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in back), key=repr) == sorted(expected, key=repr)
    assert [r.start for r in back] == np.cumsum([0, *[r.n_tokens for r in back]])[:-1].tolist()
    ids = [r.doc_id for r in back]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    # The files alone hold the same ids, without any other structure.
    parts = sorted(p for p in os.listdir(tmp_path / "all") if p.endswith(".ids"))
    flat = np.concatenate([np.memmap(tmp_path / "all" / p, "<u2") for p in parts])
    assert flat.astype("<u4").tobytes() == b"".join(bytes(r.ids) for r in back)
    tokens.write_tokens(documents.limit(0), str(tmp_path / "none"), file)
    assert tokens.read_tokens(spark, str(tmp_path / "none")).count() == 0


def plain_clusters(rows, count, rounds):
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in first[:count]]

    def assign():
        found = []
        for i, v in kept:
            distance, k = min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))
            found.append((i, v, k, distance))
        return found

    for _ in range(rounds):
        for k, own in groupby(sorted(assign(), key=lambda f: f[2]), key=lambda f: f[2]):
            own = [v for _, v, _, _ in own]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = Counter()
    for _, _, k, distance in found:
        inertia[k] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, inertia[k], sum(inertia.values()), names[k]) for i, _, k, d in found]


def test_clusters_equal_a_plain_run(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(k, (rng.normal(size=64) + rng.integers(0, 4)).astype("f4").tolist()) for k in range(300)]
    rows += [(1000 + k, rows[5][1]) for k in range(200)] + [rows[7], rows[7], (None, rows[8][1]), (None, None), (2000, [1.0] * 63)]
    rows += [(2001, []), (2002, None), (2003, [None] + [1.0] * 63), (2004, [float("nan")] * 64), (2005, [float("inf")] + [0.0] * 63)]
    rows += [(2006, [5000.0 * (-1) ** k for k in range(64)])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_clusters_job(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_clusters(rows, 16, 3), key=repr)
    assert clustering.cluster_vectors(frame.limit(0)).count() == 0
    assert clustering.cluster_vectors(frame.filter("vec_id < 3")).select("cluster").distinct().count() <= 3
