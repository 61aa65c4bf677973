"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

A document's fingerprint has 64 bits.  Two fingerprints within `radius` bits
agree fully on at least one of `radius` + 1 equal blocks, so candidates meet in
the bucket of a shared block.  Inside a bucket the fingerprints lie as vertical
bit planes: one 64-bit word holds one bit of 64 fingerprints, and a few bitwise
operations advance 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.names import document_name
from rillet.operators.graph import linked_components
from rillet.workspace import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
#: Rows of a bucket that are compared in one group; larger buckets are split.
BUCKET_ROWS = 8192
#: Rows of whole groups that are compared in one go.
ROWS_AT_ONCE = 1 << 16
#: Pairs of a fingerprint and a word of 64 others that are compared in one go.
WORDS_AT_ONCE = 1 << 15
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority vote of the shingle hashes of a whole text, as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    n = len(words) - shingle_words + 1
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at:min(at + SHINGLES_AT_ONCE, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
        set_bits += (counts.reshape(8, 256) @ _BYTE_BITS).ravel()
    return sum(1 << b for b in np.flatnonzero(set_bits * 2 > n).tolist())


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as BIGINT.

    Only A-Z are lower-cased; words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle; NULL and blank texts get 0.
    """
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all fingerprints, 64 of them in a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _within_radius(planes: np.ndarray, asked: np.ndarray, words: np.ndarray, lanes: np.ndarray,
                   radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Lanes of each word within `radius` of the fingerprint asked with it.

    The counters start so high that one difference too many overflows them.
    Three planes at a time pass a carry-save adder; pairs whose lanes have all
    overflowed are abandoned on the way.  Returns the pairs left and their lanes.
    """
    left = np.arange(len(asked))
    levels = max(1, int(radius).bit_length())
    start = (1 << levels) - 1 - radius
    count = [np.full(len(asked), FULL if start >> k & 1 else 0, np.uint64) for k in range(levels)]
    lanes = lanes.copy()

    def add(value: np.ndarray, level: int) -> None:
        for k in range(level, levels):
            count[k], value = count[k] ^ value, count[k] & value
        np.bitwise_and(lanes, ~value, out=lanes)

    for bit in range(0, 64, 3):
        x = [planes[b][words] ^ (np.uint64(0) - (asked >> np.uint64(b) & ONE)) for b in range(bit, min(bit + 3, 64))]
        x += [np.zeros_like(x[0])] * (3 - len(x))
        odd = x[0] ^ x[1]
        add(odd ^ x[2], 0)
        add(x[0] & x[1] | odd & x[2], 1)
        alive = lanes != 0
        if 2 * np.count_nonzero(alive) < len(alive):
            left, asked, words, lanes = left[alive], asked[alive], words[alive], lanes[alive]
            count = [c[alive] for c in count]
    alive = lanes != 0
    return left[alive], lanes[alive]


def _join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] in place; root[i] is the first row of i's set."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, above := root[root]):
            root[:] = above


def group_roots(prints: np.ndarray, group_end: np.ndarray, radius: int) -> np.ndarray:
    """First row linked to each row through rows of its group within `radius` bits.

    Rows of a group lie together; group_end holds the row after its last.
    """
    planes, rows = bit_planes(prints), np.arange(len(prints))
    root = rows.copy()
    first = (rows + 1) // 64
    spans = np.where(rows + 1 < group_end, (group_end - 1) // 64 - first + 1, 0)
    ends = np.cumsum(spans)
    for at in range(0, int(ends[-1]) if len(ends) else 0, WORDS_AT_ONCE):
        pair = np.arange(at, min(at + WORDS_AT_ONCE, int(ends[-1])))
        row = np.searchsorted(ends, pair, side="right")
        word = first[row] + pair - (ends[row] - spans[row])
        low = np.maximum(row + 1 - 64 * word, 0).astype(np.uint64)
        unused = np.maximum(64 * (word + 1) - group_end[row], 0).astype(np.uint64)
        lanes = (FULL << low) & (FULL >> unused)
        found, lanes = _within_radius(planes, prints[row], word, lanes, radius)
        hit, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        _join_sets(root, row[found[hit]], word[found[hit]] * 64 + lane)
    return root


def _bucket_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join all distinct fingerprints within `radius` bits of each other.

    Within a group only a tree of links is returned, never all pairs.
    """
    blocks = radius + 1
    edge = [64 * k // blocks for k in range(blocks + 1)]
    keys = F.array(*[F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << hi - lo) - 1))
                     for lo, hi in zip(edge, edge[1:])])
    keyed = prints.select("fp", F.posexplode(keys).alias("block", "key"))
    # A bucket over the limit is cut into parts, and every two parts meet in a group.
    sizes = (keyed.groupBy("block", "key").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > BUCKET_ROWS)
             .select("block", "key", F.ceil(F.col("n") / F.lit(BUCKET_ROWS / 2)).cast("int").alias("parts")))
    split = (keyed.join(sizes, ["block", "key"], "left")
             .withColumn("own", F.when(F.col("parts").isNull(), 0)
                         .otherwise(F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")))
             .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
             .filter(F.col("parts").isNull() | (F.col("own") != F.col("other"))))
    group = ["block", "key", "low", "high"]
    grouped = (split.select("fp", "block", "key", F.least("own", "other").alias("low"),
                            F.greatest("own", "other").alias("high"))
               .repartition(*group).sortWithinPartitions(*group, "fp"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            begins = np.flatnonzero((rows[group] != rows[group].shift()).any(axis=1).to_numpy())
            ends = np.append(begins[1:], len(rows))
            fp = rows["fp"].to_numpy()
            root = group_roots(fp.view(np.uint64), np.repeat(ends, ends - begins), radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": fp[linked], "b": fp[root[linked]]})

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= ROWS_AT_ONCE:
                rows = pd.concat(held, ignore_index=True)
                same = (rows[group] == rows[group].iloc[-1]).all(axis=1).to_numpy()
                cut = len(rows) - int(same.sum())
                if cut:
                    yield compare(rows.iloc[:cut].reset_index(drop=True))
                held, n = [rows.iloc[cut:]], len(rows) - cut
        if n:
            yield compare(pd.concat(held, ignore_index=True))

    return grouped.mapInPandas(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `radius` bits.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group.  Documents with equal texts,
    blank and NULL ones included, share a fingerprint and so a group.  Rows with
    a NULL doc_id take part and get the component_id of the others.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    component = linked_components(_bucket_links(distinct, radius))
    members = component.join(distinct.withColumnRenamed("fp", "node"), "node")
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(names, "component").select(F.col("node").alias("fp"), "component_id")
    groups = distinct.join(linked, "fp", "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows with the same doc_id and text are one document; a doc_id used for
    different texts names several.  A row without doc_id comes after
    all others of its group, so it stays only where none of them has one.
    """
    named = docs.withColumn("_name", F.struct(document_name().alias("id"), F.xxhash64("text").alias("text")))
    groups = near_duplicates(named.select(F.col("_name").alias("doc_id"), "text"), shingle_words, radius)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_name")).distinct()
    return named.join(kept, "_name", "left_semi").dropDuplicates(["_name"]).select(*docs.columns)
