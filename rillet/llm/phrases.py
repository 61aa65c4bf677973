"""Phrases: words that occur together far more often than apart.

Phrases of up to three words are counted in suffix trees.  The tree of a whole
corpus fits no memory, so it is partitioned vertically: every suffix, cut off after
three words, goes to the task that its first words name, and that task builds
their subtree alone.  Where a word is so frequent that its subtree would outgrow
the others, two words name the task, and where both are, three.  Leaves hold
how often a suffix occurs; a shorter phrase occurs as often as its leaves together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import runs
from rillet.operators.topk import top_k_per_group
from rillet.workspace import materialize

#: Characters that no phrase goes across.
BREAKS = ".,;:!?\n\v\f\r"
#: Suffixes that a task gets on average, at most.
SUFFIXES_PER_TASK = 10_000_000
#: A word with a larger share of a task's suffixes than one of so many parts has its subtree split.
PARTS_PER_TASK = 8
#: Bytes of text whose suffixes are counted together before they are sent.
BYTES_AT_ONCE = 16_000_000
#: Words that are numbered together: with two more after them, three of their numbers fit in 64 bits.
WORDS_AT_ONCE = 2_600_000
#: Counted suffixes that are spelled out and sent together.
ROWS_AT_ONCE = 100_000

# Texts are UTF-8, where these bytes only ever stand for these characters.
_FOLDED = bytes(0x0A if chr(b) in BREAKS else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def _folded(texts: pa.Array) -> pa.Array:
    """Texts with A to Z in lower case, tabs as spaces and every break as a line feed."""
    texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_FOLDED)) if data else data
    return pa.StringArray.from_buffers(len(texts), ends, data, offset=texts.offset)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of folded texts, and the number of each one's piece."""
    pieces = pc.split_pattern(pc.list_flatten(pc.split_pattern(texts, "\n")), " ")
    words = pc.list_flatten(pieces)
    there = pc.greater(pc.binary_length(words), 0)
    return words.filter(there), pc.list_parent_indices(pieces).filter(there).to_numpy()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, different words, and for each word in the text its number there and its piece's.

    Beyond WORDS_AT_ONCE there are up to two words more, with which the next ones begin.
    """
    for batch in batches:
        texts, langs = _folded(batch.column("text")), batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = texts.filter(pc.equal(langs.indices, code))
            for part in runs(pc.binary_length(own).to_pylist(), BYTES_AT_ONCE):
                words, pieces = _split(own[part])
                for begin in range(0, len(words), WORDS_AT_ONCE):
                    now = slice(begin, begin + WORDS_AT_ONCE + 2)
                    coded = words[now].dictionary_encode()
                    yield lang, coded.dictionary, coded.indices.to_numpy().view("u4"), pieces[now]


def _count_suffixes(codes: np.ndarray, pieces: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes of two words and more, and how often each occurs.

    A suffix is one number, with its three words as digits to the base `end` + 1;
    the last is `end` where the piece has no third word.
    """
    size, goes_on = np.uint64(end + 1), pieces[1:] == pieces[:-1]
    third = np.full(len(goes_on), end, "u4")
    np.copyto(third[:-1], codes[2:], where=goes_on[1:])
    found = codes[:-1] * size
    found += codes[1:]
    found *= size
    found += third
    found = found[:WORDS_AT_ONCE][goes_on[:WORDS_AT_ONCE]]
    found.sort()
    begins = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    return found[begins], np.diff(begins, append=len(found))


def _batch(lang: str, **columns) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang]).take(pa.array(np.zeros(rows, "i4"))), **columns})


def count_words(docs: DataFrame) -> DataFrame:
    """lang, phrase and n: how often each single word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes, _ in _words(batches):
            yield _batch(lang, phrase=words, n=np.bincount(codes[:WORDS_AT_ONCE], minlength=len(words)))

    return docs.mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _suffixes(batches: Iterator[pa.RecordBatch], frequent: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    """Suffixes of two words and more: the first two as `pair`, the `third` (empty at the end of a piece), their count, and how many words name the task."""
    for lang, words, codes, pieces in _words(batches):
        found, n = _count_suffixes(codes, pieces, len(words))
        often = pc.is_in(words, pa.array(frequent.get(lang, []), pa.string())).to_numpy(zero_copy_only=False)
        ends = pa.concat_arrays([words, pa.array([""])])
        for at in range(0, len(found), ROWS_AT_ONCE):
            pair, third = np.divmod(found[at:at + ROWS_AT_ONCE], np.uint64(len(ends)))
            a, b = np.divmod(pair, np.uint64(len(ends)))
            yield _batch(lang, pair=pc.binary_join_element_wise(words.take(pa.array(a)), words.take(pa.array(b)), " "),
                         third=ends.take(pa.array(third)), n=n[at:at + ROWS_AT_ONCE],
                         named_by=(1 + often[a] + (often[a] & often[b])).astype("i1"))


class _Level:
    """One level of the subtrees: neighbouring rows with equal keys become one, with their counts added up."""

    def __init__(self, *keys: str):
        self.keys, self.open = list(keys), None

    def close(self, rows: pa.Table | None) -> pa.Table | None:
        """Nodes that are complete after these rows; without rows, the one that was still open."""
        if rows is None or not len(rows):
            done, self.open = (self.open, None) if rows is None else (None, self.open)
            return done
        rows = rows.select([*self.keys, "n"])
        rows = (pa.concat_tables([self.open, rows]) if self.open else rows).combine_chunks()
        columns = [rows.column(key).chunk(0) for key in self.keys]
        changes = np.zeros(len(rows) - 1, bool)
        for column in columns:
            changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        begins = np.append(0, np.flatnonzero(changes) + 1)
        nodes = rows.select(self.keys).take(pa.array(begins)).append_column(
            "n", pa.array(np.add.reduceat(rows.column("n").to_numpy(), begins)))
        self.open = nodes[-1:]
        return nodes[:-1]


def count_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """lang, phrase and n of the phrases of two and three words that occur at least `least` times."""
    total = words.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SUFFIXES_PER_TASK))
    frequent: dict[str, list[str]] = {}
    # At most tasks * PARTS_PER_TASK words have so large a share.
    for lang, word in words.filter(F.col("n") * tasks * PARTS_PER_TASK > total).select("lang", "phrase").collect():
        frequent.setdefault(lang, []).append(word)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves, pairs = _Level("lang", "pair", "named_by", "third"), _Level("lang", "pair", "named_by")

        def phrases(nodes: pa.Table | None) -> Iterator[pa.RecordBatch]:
            if not nodes:
                return
            enough = pc.greater_equal(nodes["n"], least)
            if "third" in nodes.column_names:
                nodes = nodes.filter(pc.and_(enough, pc.greater(pc.binary_length(nodes["third"]), 0)))
                names = pc.binary_join_element_wise(nodes["pair"], nodes["third"], " ")
            else:  # the subtree of such a pair lies in many tasks, with a part of its count in each
                nodes = nodes.filter(pc.or_(enough, pc.equal(nodes["named_by"], 3)))
                names = nodes["pair"]
            yield from pa.table({"lang": nodes["lang"], "phrase": names, "n": nodes["n"]}).to_batches()

        for batch in batches:
            done = leaves.close(pa.Table.from_batches([batch]))
            yield from phrases(done)
            if done:
                yield from phrases(pairs.close(done))
        done = leaves.close(None)
        if done:
            yield from phrases(done)
            yield from phrases(pairs.close(done))
            yield from phrases(pairs.close(None))

    name = (F.when(F.col("named_by") == 1, F.substring_index("pair", " ", 1)).when(F.col("named_by") == 2, F.col("pair"))
            .otherwise(F.concat_ws(" ", "pair", "third")))
    suffixes = docs.mapInArrow(partial(_suffixes, frequent=frequent), "lang string, pair string, third string, n bigint, named_by tinyint")
    subtrees = (suffixes.repartition(tasks, "lang", name)
                .sortWithinPartitions("pair", "lang", "third").mapInArrow(build, "lang string, phrase string, n bigint"))
    return subtrees.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def find_phrases(docs: DataFrame, least: int = 10, covered: float = 0.5, most: int = 2000) -> DataFrame:
    """The `most` best phrases of two and three words of each language.

    docs has text and lang; rows without lang form the language `und`, and NULL or
    empty texts hold no words.  Words lie between spaces and tabs, with A to Z in
    lower case, and no phrase goes across punctuation or a line end (BREAKS).
    Repeated rows count as often as they occur.

    A phrase that occurs a times, at least `least`, is cut after each of its words:
    parts that occur l and r times give the score a * a / (l * r) in millionths,
    and the lowest counts, of equal ones the earliest cut.  A phrase is dropped if
    a longer one around it occurs at least `covered` times as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and
    score, best first; equal scores come by falling a, then by phrase.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = materialize(count_words(docs))
    counts = materialize(count_phrases(docs, words, least).unionByName(words.filter(F.col("n") >= least)))

    parts = F.split("phrase", " ", -1)
    phrases = counts.withColumn("parts", parts).filter(F.size("parts") > 1)
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("parts") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", F.array_join(F.slice("parts", 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), " ").alias("right"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    scored = scored.select("lang", "phrase", "a", F.struct(
        F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r).alias("score"), "cut", "l", "r").alias("best"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("best").alias("best"))

    inner = phrases.filter(F.size("parts") == 3).select(
        "lang", F.explode(F.array(F.array_join(F.slice("parts", 1, 2), " "), F.array_join(F.slice("parts", 2, 2), " "))).alias("phrase"),
        "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (F.col("around") < F.lit(covered) * F.col("a")))

    best = top_k_per_group(kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score"), ["lang"],
                           [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
