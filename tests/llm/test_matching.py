"""SimHash groups, sketches and benchmark leaks against brute force."""

import hashlib
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rillet.llm import decontamination, simhash, sketches
from tests.llm.conftest import made_text


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_roots(prints, radius):
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force(documents):
    rows = simhash.near_duplicates(documents).collect()
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    prints = [slow_fingerprint(t) for _, t in texts]
    roots = slow_roots(prints, 3)
    smallest = {}
    for (doc_id, _), root in zip(texts, roots):
        smallest[root] = min((d for d in (smallest.get(root), doc_id) if d is not None), default=None)
    want = sorted(((d, f"{p:016x}", smallest[r]) for (d, _), p, r in zip(texts, prints, roots)), key=str)
    assert sorted(map(tuple, rows), key=str) == want


def test_groups_in_split_buckets_are_whole(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    rng = np.random.default_rng(5)
    prints = sorted({int(a) ^ 1 << int(b) for a in rng.integers(0, 1 << 62, 6) for b in rng.integers(0, 62, 12)})
    links = simhash._bucket_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 3).collect()
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    want = slow_roots(prints, 3)
    assert [root[p] for p in prints] == [prints[k] for k in want]


def test_one_document_of_each_group_stays(documents):
    kept = simhash.keep_one_per_group(documents)
    groups = {r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_texts_that_share_an_id_all_stay(spark):
    rows = [(1, made_text(1)), (1, made_text(2)), (1, made_text(2)), (2, made_text(2)), (2, made_text(3))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == sorted([rows[0], rows[1], rows[4]])


def test_sketches_find_what_differs(documents):
    rows = {(r.doc_id, r.n_chars): r for r in sketches.compare_with_edits(documents).collect()}
    texts = sorted({(r.doc_id, r.text or "") for r in documents.collect() if r.doc_id is not None and r.doc_id != 21})

    def paragraphs(text):
        return set(re.findall(sketches.PARAGRAPH, text))

    def share(a, b):
        a, b = paragraphs(a), paragraphs(b)
        return len(a & b) / len(a | b) if a | b else 1.0

    for (doc_id, text), (next_id, after) in zip(texts, texts[1:] + texts[:1]):
        if next_id != doc_id + 7 and next_id != 0:
            continue  # the repeated document lies between
        row, half = rows[doc_id, len(text)], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row.near_edited - share(text, edited)) < 1e-9
        assert abs(row.near_next - share(text, after)) < 1e-9


def test_fingerprints_alone_tell_which_paragraphs_differ(spark):
    lines = [f"line {k} of the made-up text" for k in range(3000)]
    # Small and large changes, unrelated texts, texts of very different length, empty ones.
    pairs = [(lines[:n], lines[k:m]) for n, k, m in (
        (0, 0, 0), (5, 0, 6), (20, 10, 30), (40, 40, 80), (300, 0, 299), (500, 250, 750), (3, 0, 3000), (1500, 1500, 3000))]
    rows = spark.createDataFrame([(k, "\n".join(a), "\n".join(b)) for k, (a, b) in enumerate(pairs)], "id int, a string, b string")
    digests = {r.text: r.digest for r in spark.createDataFrame([(x,) for x in lines], "text string").select(
        "text", sketches.paragraph_digests(F.col("text"))[0].alias("digest")).collect()}
    prints = rows.select("id", *(sketches.fingerprint(sketches.sketch(sketches.paragraph_digests(F.col(c)))).alias(c) for c in "ab"))
    stored = spark.createDataFrame(prints.collect(), "id int, a string, b string")
    a, b = (sketches.read_fingerprint(F.col(c)) for c in "ab")
    for row in stored.select("id", sketches.differing_paragraphs(a, b).alias("found"), sketches.likeness(a, b).alias("near")).collect():
        one, other = map(set, pairs[row.id])
        assert row.found == sorted(digests[x] for x in one ^ other)
        assert abs(row.near - (len(one & other) / len(one | other) if one | other else 1)) < 1e-9


def test_contained_items_match_brute_force(spark, documents):
    inside = documents.filter("doc_id = 14").first().text.split()
    items = [(1, " ".join(inside[5:40]).upper()), (2, " ".join(inside[:30] + ["other"] * 4)), (3, "two words"),
             (4, None), (5, " ".join(inside[5:15] + made_text(99, 20).split())), (1, " ".join(inside[5:40])), (None, "")]
    found = decontamination.find_contained_items(documents, spark.createDataFrame(items, "item_id long, text string"))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    want = set()
    for doc in documents.collect():
        for item_id, text in items:
            wanted = shingles(text)
            if wanted and len(wanted & shingles(doc.text)) / len(wanted) >= 0.8:
                want.add((doc.doc_id, item_id))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and (14, 1) in want
    left = decontamination.remove_contaminated(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert left.count() == documents.count() - sum(d.doc_id in {w[0] for w in want} for d in documents.collect())


def test_empty_tables(documents):
    none = documents.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert sketches.compare_with_edits(none).count() == 0
    assert decontamination.find_contained_items(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0
