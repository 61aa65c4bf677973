"""Token files: all documents as flat arrays of token ids that training reads by memory map.

A folder of token files holds numbered parts.  `part-000012.ids` has the ids of
its documents one after the other, as unsigned 16-bit numbers where the
vocabulary allows it and as unsigned 32-bit numbers elsewhere.
`part-000012.offsets` has a signed 64-bit number for each document and one more:
where its ids begin in the part, and where the last ones end.
`part-000012.documents` has the doc_id of each as a signed 64-bit number.  All
numbers are little-endian.  The manifest, a Parquet table, lists the parts with
the documents and ids that precede each, so any document's place in the whole
is known without reading other parts.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.storage import open_folder
from rillet.llm.words import WordMemo

MANIFEST = "_manifest"
#: Written in place of a doc_id that is NULL.
NO_ID = -(1 << 63)
#: Bytes of ids that a task holds before it hands them on.
BYTES_AT_ONCE = 8_000_000

# White space as tokenizers see it; Python counts the separators 1C to 1F too.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_UNITS = re.compile(f"{_SPACE}?{_OTHER}+|{_SPACE}+(?!{_OTHER})")


class _Blank(Exception):
    """A word of nothing but white space."""


class ByteTokens:
    """Token ids of texts by a byte-level tokenizer that keeps white space.

    No token of such a tokenizer goes on after a word, and the last space before a
    word belongs to that word.  So each word is tokenized once, together with
    that space, and remembered.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = WordMemo(self._after_space)
        self.units = WordMemo(self._encoded)

    def _encoded(self, unit: str) -> bytes:
        return np.array(self.tokenizer.encode(unit, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _after_space(self, word: str) -> bytes:
        if not word or word.isspace():
            raise _Blank
        # Letters or digits and the marks behind them are never one token.
        stem = word.rstrip(".,")
        if stem != word and stem[-1:].isalnum():
            return self.spaced[stem] + self.units[word[len(stem):]]
        return self._encoded(word if word[0] == "\n" else " " + word)

    def __call__(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned numbers of `width` bytes."""
        text = text or ""
        if any(token in text for token in self.special):  # these change how the space before them is cut
            return self._encoded(text)
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            return (self._encoded(first) if first else b"") + b"".join(map(self.spaced.__getitem__, words))
        except _Blank:  # spaces in a row make tokens of their own
            return b"".join(map(self.units.__getitem__, _UNITS.findall(text)))


@lru_cache(maxsize=2)
def _tokens(tokenizer_file: str) -> ByteTokens:
    return ByteTokens(tokenizer_file)


class _Part:
    """The three files of one part, under temporary names until they are complete."""

    KINDS = ("ids", "offsets", "documents")

    def __init__(self, folder: str, part: int):
        self.files, path = open_folder(folder)
        self.name, self.temporary = f"{path}/part-{part:06d}", f"{path}/_temporary-{uuid.uuid4().hex}"
        self.out = [self.files.open_output_stream(f"{self.temporary}.{kind}", compression=None) for kind in self.KINDS]
        self.documents = self.bytes = 0

    def write(self, names: pd.Series, ids: list[bytes], width: int) -> None:
        ends = self.bytes + np.cumsum([0, *map(len, ids)])
        for out, data in zip(self.out, (b"".join(ids), (ends[:-1] // width).astype("<i8").tobytes(),
                                        names.to_numpy("<i8").tobytes())):
            out.write(data)
        self.documents, self.bytes = self.documents + len(ids), int(ends[-1])

    def close(self, width: int) -> None:
        self.out[1].write(np.array([self.bytes // width], "<i8").tobytes())
        for out, kind in zip(self.out, self.KINDS):
            out.close()
            self.files.move(f"{self.temporary}.{kind}", f"{self.name}.{kind}")


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Write the token ids of all documents into a new folder, in ascending order of doc_id.

    Each document is the ids of its whole text, then `end_id`; a NULL or empty
    text is `end_id` alone.  Rows without doc_id come first, and rows that share one
    lie together.  doc_id is a whole number.  A task that runs again writes the
    same files again; readers open only what the manifest, written last, names.
    tokenizer_file defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
               .select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, number, part = _tokens(path), TaskContext.get().partitionId(), None
        end = np.array([end_id], f"<u{tokens.width}").tobytes()
        for batch in batches:
            part = part or _Part(folder, number)
            begin, ids, held = 0, [], 0
            for k, text in enumerate(batch["text"], 1):
                ids.append(tokens(text) + end)
                held += len(ids[-1])
                if held > BYTES_AT_ONCE or k == len(batch):
                    part.write(batch["doc_id"].iloc[begin:k], ids, tokens.width)
                    begin, ids, held = k, [], 0
        if part:
            part.close(tokens.width)
            yield pd.DataFrame({"part": [number], "width": [tokens.width], "documents": [part.documents],
                                "tokens": [part.bytes // tokens.width]})

    parts = ordered.mapInPandas(write, "part int, width int, documents bigint, tokens bigint")
    # One row for each part, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("documents", "tokens")]
                 ).write.parquet(f"{folder}/{MANIFEST}")


def _array(files, name: str, kind: str):
    """All numbers of a file: mapped into memory where it is local, else read."""
    import pyarrow as pa
    from pyarrow import fs

    with pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: doc_id, start, n_tokens and ids of each document.

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit numbers.
    """
    names = ["doc_id", "start", "n_tokens", "ids"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for part in (row for batch in batches for row in batch.itertuples(index=False)):
            ids, offsets, documents = (_array(files, f"{root}/part-{part.part:06d}.{kind}", number) for kind, number in (
                ("ids", f"<u{part.width}"), ("offsets", "<i8"), ("documents", "<i8")))
            if len(offsets) != part.documents + 1 or len(ids) != part.tokens:
                raise ValueError(f"part {part.part} of {folder} is not as long as its manifest says")
            begin = 0
            while begin < part.documents:
                end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BYTES_AT_ONCE // 4)) - 1)
                own = ids[offsets[begin]:offsets[end]].astype("<u4").tobytes()
                at = offsets[begin:end + 1] - offsets[begin]
                yield pd.DataFrame({"doc_id": documents[begin:end], "start": part.tokens_before + offsets[begin:end],
                                    "n_tokens": np.diff(at), "ids": [own[4 * a:4 * b] for a, b in zip(at, at[1:])]},
                                   columns=names)
                begin = end

    parts = spark.read.schema("part int, width int, documents bigint, tokens bigint, documents_before bigint, "
                              "tokens_before bigint").parquet(f"{folder}/{MANIFEST}")
    found = parts.repartition(max(parts.count(), 1)).mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
