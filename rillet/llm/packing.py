"""Packing of tokenized documents along a Hilbert curve.

Every document gets a vector of its hashed character runs, projected to a few
dimensions.  The curve visits similar vectors close together; documents are
range-sorted by their place on it and cut one after another into sequences, so
a training sequence holds related texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import WordMemo

DIMENSIONS = 4
BITS = 12
#: Bytes of ids after which finished pieces are handed on.
BYTES_AT_ONCE = 8_000_000


#: Rows of a random projection with entries -1 and 1, for each value of four hashed bits.
_ROWS = 1 - 2 * (np.arange(1 << DIMENSIONS)[:, None] >> np.arange(DIMENSIONS) & 1)


def text_vector(text: str | None) -> np.ndarray:
    """Projected counts of all runs of four bytes, scaled to length 1; zeros for shorter texts."""
    data = (text or "").encode("utf-8", "surrogatepass")
    grams = np.ndarray(max(len(data) - 3, 0), "<u4", data.ljust(4), strides=(1,))  # one begins at each byte
    counts = np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(32 - DIMENSIONS), minlength=len(_ROWS))
    total = counts @ _ROWS
    return total / max(float(np.sqrt((total ** 2).sum())), 1.0)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of points with coordinates in [0, 2**bits).

    Going from the coarsest bit down, each step undoes the rotation and the
    reflection of the sub-cube that a point lies in; a Gray code then gives the
    order of the sub-cubes.
    """
    x = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k, axis in enumerate(x):
            flip = (axis & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0] ^ swap)
            if k:
                x[k] = axis ^ swap
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & 1 << level, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ turned) >> level & 1
    return key


def curve_position(text: Column) -> Column:
    """Place of a text on the curve, as BIGINT."""
    @F.pandas_udf("bigint")
    def place(texts: pd.Series) -> pd.Series:
        vectors = np.array([text_vector(t) for t in texts]).reshape(-1, DIMENSIONS)
        return pd.Series(hilbert_key(((vectors + 1) / 2 * ((1 << BITS) - 1)).round()))

    return place(text)


class WordTokens:
    """Token ids of texts by a tokenizer that drops white space.

    No token spans a space or a line break, so each word between them is
    tokenized once and remembered.  Where the tokenizer only spells out letters and
    never parts them, new words of plain letters go straight to its model.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.lowers = "Lowercase" in str(self.tokenizer.normalizer)
        self.spelling = self._spelling()
        self.memo = WordMemo(self._encoded)

    def _spelling(self) -> dict[int, str] | None:
        """How the model gets each small Latin letter; None if it may get a word of them in another way."""
        letters = "".join(c for c in map(chr, range(ord("ɐ"))) if c.isalpha() and c == c.lower())
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not cut or normalizer and normalizer.normalize_str(letters) != letters or any(t.content.isalpha() for t in added):
            return None
        spelled = {ord(c): "".join(piece for piece, _ in cut.pre_tokenize_str(c)) for c in letters}
        whole = [piece for piece, _ in cut.pre_tokenize_str(letters)]
        return spelled if whole == [letters.translate(spelled)] else None

    def _encoded(self, word: str) -> bytes:
        # "The," has the ids of "the" and of ",": letters and marks are never one token.
        stem, low = word.rstrip(punctuation), word.lower()
        if self.spelling and word == low and word.isalpha() and max(word) < "ɐ":
            return np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))], "<u4").tobytes()
        if self.lowers and stem.isalpha() and max(low) < "ɐ" and (stem != word or low != word):
            return self.memo[low[:len(stem)]] + (self.memo[word[len(stem):]] if stem != word else b"")
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.memo.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _tokens(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def _last_sizes(n: int) -> list[int]:
    """Falling powers of two that add up to n."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Cut all documents, in curve order, into sequences of `length` tokens.

    Each document is its token ids followed by `end_id`; a NULL or blank text is
    `end_id` alone, and repeated rows are packed as often as they occur.  The
    tokens left at the end of a partition fill sequences whose lengths are
    powers of two, so no sequence needs padding.  Returns one row per piece:
    doc_id, start (in the document), length, ids (little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset (in the sequence).
    tokenizer_file defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = _tokens(path), np.array([end_id], "<u4").tobytes()
        done, held = [], 0
        sequence, opened, filled = 0, [], 0
        for batch in batches:
            sequence = sequence or int(batch["partition"].iloc[0]) << 33
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens(text) + end
                total, start = len(ids) // 4, 0
                while start < total:
                    n = min(total - start, length - filled)
                    opened.append([doc_id, start, n, ids[4 * start:4 * (start + n)], total, sequence, filled])
                    start, filled = start + n, filled + n
                    if filled == length:
                        done += opened
                        sequence, opened, filled = sequence + 1, [], 0
                held += len(ids)
                if held > BYTES_AT_ONCE:
                    yield pd.DataFrame(done, columns=names)
                    done, held = [], 0
        sizes = _last_sizes(filled)
        offset = 0
        for doc_id, start, n, ids, total, _, _ in opened:
            while n:
                part = min(n, sizes[0] - offset)
                done.append([doc_id, start, part, ids[:4 * part], total, sequence, offset])
                start, n, ids, offset = start + part, n - part, ids[4 * part:], offset + part
                if offset == sizes[0]:
                    sequence, sizes, offset = sequence + 1, sizes[1:], 0
        yield pd.DataFrame(done, columns=names)

    order = ["place", "tie", "doc_id"]
    # Copies share a place; the tie spreads them over partitions.
    placed = (docs.select("doc_id", "text", curve_position(F.col("text")).alias("place"),
                          F.xxhash64("doc_id", "text").alias("tie"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().alias("partition")))
    pieces = placed.mapInPandas(pack, "doc_id string, start bigint, length bigint, ids binary, "
                                      "doc_tokens bigint, sequence_id bigint, offset bigint")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
