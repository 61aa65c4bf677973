"""Document fingerprints as invertible Bloom lookup sketches of their paragraphs.

A sketch hashes every distinct paragraph into one cell of each of its rows; a
cell holds the exclusive or of its digests.  Subtracting the sketches of two
versions cancels what they share.  Peeling then recovers the digests that
differ: a digest carries its own check, so a cell with one digest left gives it
away, and taking that digest out of its other cells frees the next.

A fingerprint is the smallest sketch that gives back all digests of its text,
so it grows with the text, and two fingerprints are enough to tell which
paragraphs differ: where their difference does not peel, both are made larger
from the digests they give back, and subtracted again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.workspace import materialize

#: A paragraph is a line; long ones end at a sentence end after 120 characters, at 400 at the latest.
PARAGRAPH = r"[^\n]{120,400}?[.!?](?=\s)|[^\n]{1,400}"
#: Rows of a sketch, and the cells that each has in the smallest one; every size up has twice as many.
ROWS, COLUMNS = 3, 16
COLUMN_BITS = COLUMNS.bit_length() - 1
SIZES = 24
#: Digests per column of the smallest sketch that a text may get.
LOAD = 1
CHECK_BITS = 24
PEELING_ROUNDS = 64
#: Neighbouring doc_ids that one task orders at once.
IDS_AT_ONCE = 1024


def _check(digest: Column) -> Column:
    return F.hash(F.shiftright(digest, CHECK_BITS)).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; none for an empty or NULL text.

    The lower bits of a digest are a check of the upper ones.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))

    def digest(paragraph: Column) -> Column:
        upper = F.shiftleft(F.xxhash64(paragraph), CHECK_BITS)
        return upper.bitwiseOR(_check(upper).cast("bigint"))

    return F.array_distinct(F.transform(found, digest))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _row(digests: Column, row: int, size: Column) -> Column:
    """Cells of one row: the digests are halved by one bit of their hash after the other, then combined."""
    def halved(groups: Column, bit: Column) -> Column:
        def side(group: Column, value: int) -> Column:
            return F.filter(group, lambda d: F.getbit(d["place"], bit) == value)

        return F.flatten(F.transform(groups, lambda group: F.array(side(group, 0), side(group, 1))))

    placed = F.transform(digests, lambda d: F.struct(F.hash(F.lit(row), d).alias("place"), d.alias("digest")))
    groups = F.aggregate(F.sequence(F.lit(0), size + (COLUMN_BITS - 1)), F.array(placed), halved)
    return F.transform(groups, lambda group: F.aggregate(
        group, F.lit(0).cast("bigint"), lambda cell, d: cell.bitwiseXOR(d["digest"])))


def _cells(digests: Column, size: Column) -> Column:
    return F.concat(*(_row(digests, row, size) for row in range(ROWS)))


def _size(cells: Column) -> Column:
    return F.round(F.log2(F.size(cells) / (ROWS * COLUMNS))).cast("int")


def _subtracted(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def _peeled(cells: Column) -> Column:
    """The digests in cells, or NULL if some stay hidden."""
    def peel(state: Column, _: Column) -> Column:
        def take_out(pure: Column) -> Column:
            return F.struct(_subtracted(state["cells"], _cells(pure, _size(state["cells"]))).alias("cells"),
                            F.concat(state["found"], pure).alias("found"), F.lit(True).alias("going"))

        pure = F.array_distinct(F.filter(state["cells"], lambda c: (c != 0) & (
            _check(c) == c.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))))
        stopped = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(False).alias("going"))
        return F.when(state["going"], _once(pure, lambda one: F.when(F.size(one) > 0, take_out(one)).otherwise(
            stopped))).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, peel, lambda state: F.when(
        F.forall(state["cells"], lambda c: c == 0), state["found"]))


def _first_size(attempt: Callable[[Column], Column], kind: str) -> Column:
    """The first result that is not NULL, trying one size after the other."""
    return F.aggregate(F.sequence(F.lit(0), F.lit(SIZES)), F.lit(None).cast(kind),
                       lambda found, size: F.coalesce(found, attempt(size)))


def sketch(digests: Column) -> Column:
    """The number of digests, and the cells of the smallest sketch that gives all of them back."""
    def attempt(size: Column) -> Column:
        large_enough = F.size(digests) <= LOAD * COLUMNS * F.pow(F.lit(2), size)
        return F.when(large_enough, _once(_cells(digests, size), lambda cells: F.when(_peeled(cells).isNotNull(), cells)))

    return F.struct(F.size(digests).alias("digests"), _first_size(attempt, "array<bigint>").alias("cells"))


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Digests of the paragraphs that only one of two texts has, in order, from the sketches of both."""
    def attempt(more: Column) -> Column:
        def grown(cells: Column, size: Column) -> Column:
            return F.when(_size(cells) == size, cells).otherwise(
                _once(_peeled(cells), lambda digests: _cells(digests, size)))

        largest = F.greatest(_size(a["cells"]), _size(b["cells"]))
        return _once(largest + more, lambda size: _once(
            _subtracted(grown(a["cells"], size), grown(b["cells"], size)), _peeled))

    return F.array_sort(_first_size(attempt, "array<bigint>"))


def likeness(a: Column, b: Column, differing: Column | None = None) -> Column:
    """Shared paragraphs over all paragraphs of two texts, from their sketches; 1 for two empty texts."""
    both = a["digests"] + b["digests"]
    return F.when(both == 0, 1.0).otherwise(_once(
        F.size(differing_paragraphs(a, b) if differing is None else differing), lambda n: (both - n) / (both + n)))


def fingerprint(sketched: Column) -> Column:
    """A sketch as hexadecimal text: 8 digits for the number of digests, then 16 for each cell."""
    return F.concat(F.lpad(F.hex(sketched["digests"]), 8, "0"), F.array_join(
        F.transform(sketched["cells"], lambda cell: F.lpad(F.hex(cell), 16, "0")), ""))


def read_fingerprint(text: Column) -> Column:
    """The sketch that a fingerprint was written from."""
    cells = F.regexp_extract_all(F.substr(text, F.lit(9)), F.lit("[0-9A-F]{16}"), F.lit(0))
    return F.struct(F.conv(F.substring(text, 1, 8), 16, 10).cast("int").alias("digests"),
                    F.transform(cells, lambda cell: F.conv(cell, 16, -10).cast("bigint")).alias("cells"))


def _following(ids: DataFrame) -> DataFrame:
    """Each number of column id with the next larger one; the largest with the smallest.

    Numbers are range-partitioned and looked at within their partition; only one
    number per partition is ordered in one task.
    """
    placed = materialize(ids.distinct().repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    parts = placed.groupBy("part").agg(F.min("id").alias("first"))
    everywhere = Window.orderBy("part")
    after = parts.select("part", F.coalesce(F.lead("first").over(everywhere), F.min("first").over(
        everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    within = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    return (placed.withColumn("next", within).join(F.broadcast(after), "part")
            .select("id", F.coalesce("next", "after").alias("next")))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add next_text, the text of the next document by doc_id; the first follows the last.

    Rows that repeat a doc_id are ordered by text.  NULL texts are empty.  A row
    without doc_id has no place in the order and an empty next text.
    """
    run = F.floor(F.col("doc_id") / IDS_AT_ONCE)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), run.alias("run"))
    first = texts.filter("doc_id IS NOT NULL").groupBy("run").agg(F.min("doc_id").alias("first"))
    after = _following(first.select(F.col("run").alias("id"))).join(first.withColumnRenamed("run", "next"), "next")
    heads = texts.join(after.select(F.col("id").alias("before"), F.col("first").alias("doc_id")), "doc_id")
    heads = heads.groupBy("before").agg(F.min("text").alias("_after")).withColumnRenamed("before", "_run")
    # Rows without doc_id are spread by their text.
    spread = F.coalesce("run", -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 20)))
    placed = texts.withColumn("_run", spread).withColumn(
        "_next", F.lead("text").over(Window.partitionBy("_run").orderBy("doc_id", "text")))
    return placed.join(heads, "_run", "left").select("doc_id", "text", F.when(F.col("doc_id").isNull(), "").otherwise(
        F.coalesce("_next", "_after")).alias("next_text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare it with its neighbour.

    The edited text has its last half replaced by as much of the beginning of
    the next document.  near_edited and near_next are the likeness of the
    document's fingerprint to those of its edited version and of the next
    document; changed_paragraphs has the digests that only one version has.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    sketches = with_next_text(docs).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *(_once(paragraph_digests(F.col(text)), sketch).alias(name)
          for text, name in (("text", "own"), ("edited", "other"), ("next_text", "next"))))
    own, other = F.col("own"), F.col("other")
    return sketches.withColumn("changed_paragraphs", differing_paragraphs(own, other)).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(own).alias("fingerprint"),
        fingerprint(other).alias("edited_fingerprint"),
        likeness(own, other, F.col("changed_paragraphs")).alias("near_edited"),
        likeness(own, F.col("next")).alias("near_next"), "changed_paragraphs")
