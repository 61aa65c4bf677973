"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one public
vocabulary.  A word's probability is the sum over all ways to cut it into
pieces, which the forward algorithm adds up; a text is the product of its words.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import WORDS_KEPT, WordMemo, runs

#: Letters in a row; longer runs, as in scripts without spaces, are scored in parts.
WORD = re.compile(r"[^\W\d_]{1,24}")
# The pattern above takes numbers such as ½ for letters, and cuts words at vowel signs and accents of their own.
# Beyond the first plane, which Python looks up at once, every character counts as unusual.
_NO_LETTERS = "".join(c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c) in ("Nl", "No", "Mn", "Mc", "Me"))
_UNUSUAL = re.compile(f"[{_NO_LETTERS}\U00010000-\U0010FFFF]")
_ANY_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,23}")
SMOOTHING = 0.5
#: Probability of a character that no piece covers.
UNKNOWN = 1e-9
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
START = "▁"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case: letters in a row, with the marks on them."""
    text = (text or "").lower()
    return (_ANY_WORD if _UNUSUAL.search(text) else WORD).findall(text)


class Pieces:
    """The vocabulary's pieces, found by a hash of their characters."""

    def __init__(self, vocabulary_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
        self.size = self.model.get_piece_size()
        usable = [i for i in range(self.size) if not (self.model.is_control(i) or self.model.is_unknown(i)
                                                     or self.model.is_byte(i))]
        text = [self.model.id_to_piece(i) for i in usable]
        self.longest = min(max(map(len, text)), 16)
        keep = [k for k, t in enumerate(text) if len(t) <= self.longest]
        sums = prefix_hashes([text[k] for k in keep])
        hashes = mixed(sums[np.arange(len(keep)), [len(text[k]) for k in keep]])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable)[keep][order]
        # First position for each value of the upper bits: a search looks at few entries.
        self.first = np.searchsorted(self.hashes, np.arange(1 << 17, dtype=np.uint64) << np.uint64(47))
        self.deepest = int(np.diff(np.append(self.first, len(self.hashes))).max())
        self.memo = WordMemo(lambda word: np.array(self.model.encode(word), np.uint16).tobytes())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each piece, or the vocabulary's size where there is none."""
        hashes = mixed(hashes)
        at, found = self.first[(hashes >> np.uint64(47)).astype(np.int64)], np.full(len(hashes), self.size)
        for step in range(self.deepest):
            k = np.minimum(at + step, len(self.hashes) - 1)
            np.copyto(found, self.ids[k], where=self.hashes[k] == hashes)
        return found


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes of short pieces over the upper bits as well."""
    return (hashes ^ hashes >> np.uint64(32)) * BASE


def prefix_hashes(words: list[str]) -> np.ndarray:
    """Polynomial hash of every prefix of every word; column n is for n characters."""
    chars = np.array(words, dtype=np.str_)
    codes = chars.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    sums = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
    for k in range(codes.shape[1]):
        sums[:, k + 1] = sums[:, k] * BASE + codes[:, k]
    return sums


def word_log_probabilities(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations.

    chances has a row per piece, and a last row of zeros for what is none.
    """
    out = np.empty((len(words), chances.shape[1]))
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        sums = prefix_hashes([START + words[r] for r in rows])
        forward = [np.ones((len(rows), chances.shape[1]))]
        for end in range(1, n + 2):
            total = forward[end - 1] * UNKNOWN
            for begin in range(max(0, end - pieces.longest), end):
                power = np.uint64(pow(int(BASE), end - begin, 1 << 64))
                found = pieces.find(sums[:, end] - sums[:, begin] * power)
                known = np.flatnonzero(found < pieces.size)
                total[known] += forward[begin][known] * chances[found[known]]
            forward.append(total)
        out[rows] = np.log(np.maximum(forward[-1], 1e-300))
    return out


@lru_cache(maxsize=1)
def _pieces(vocabulary_file: str) -> Pieces:
    return Pieces(vocabulary_file)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def learn_languages(labelled: DataFrame, vocabulary_file: str | None = None) -> dict[str, np.ndarray]:
    """Piece probabilities of each language, from all rows with text and lang.

    Only counts per language and piece reach the driver, so their number is
    bounded by the vocabulary.  A language without any letter is not learned.
    """
    path = _vocabulary(vocabulary_file)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, counts = _pieces(path), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                ids = b"".join(map(pieces.memo.__getitem__, words_of(text)))
                if lang not in counts:
                    counts[lang] = np.zeros(pieces.size, np.int64)
                np.add.at(counts[lang], np.frombuffer(ids, np.uint16), 1)
        for lang, of in counts.items():
            used = np.flatnonzero(of)
            yield pd.DataFrame({"lang": lang, "piece": used, "n": of[used]})

    rows = (labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
            .mapInPandas(count, "lang string, piece int, n bigint")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    size = _pieces(path).size
    learned = {}
    for lang, own in sorted(rows.groupby("lang"), key=lambda x: x[0]):
        counts = np.full(size, SMOOTHING)
        counts[own["piece"]] += own["n"]
        learned[lang] = counts / counts.sum()
    return learned


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray],
                       vocabulary_file: str | None = None) -> DataFrame:
    """Add lang_pred and score, the language's share of the text's probability, in place of columns of these names.

    The whole text counts.  A text that is NULL or has no letter is `und` with
    score 0, and so is every text when no language was learned.
    """
    path, names = _vocabulary(vocabulary_file), list(languages)
    if not names:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    chances = docs.sparkSession.sparkContext.broadcast(
        np.vstack([np.column_stack([languages[x] for x in names]), np.zeros(len(names))]))

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, bytes] = {}
        for texts in batches:
            found: list[tuple[str, float]] = []
            for part in runs([len(t or "") for t in texts]):
                words = [words_of(t) for t in texts.iloc[part]]
                new = list(set().union(*words) - known.keys())
                if len(known) + len(new) > WORDS_KEPT:
                    known.clear()
                    new = list(set().union(*words))
                if new:
                    logs = word_log_probabilities(new, _pieces(path), chances.value).astype(np.float32)
                    known.update(zip(new, map(bytes, logs)))
                for own in words:
                    if not own:
                        found.append(("und", 0.0))
                        continue
                    rows = np.frombuffer(b"".join(map(known.__getitem__, own)), np.float32)
                    total = rows.reshape(-1, len(names)).sum(axis=0, dtype=np.float64)
                    best = int(total.argmax())
                    found.append((names[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, identify("text").alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
