"""Text quality by a linear model on n-gram indicators scaled by naive Bayes.

Every n-gram has the logarithm of the ratio of its frequencies in good and in
bad documents.  A document is the vector of the ratios of the n-grams it
contains, scaled to length 1; a linear support vector machine is fitted on
these vectors by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.words import WordMemo
from rillet.workspace import materialize

FEATURES = 1 << 18
#: Documents of each class that the support vector machine is fitted on at most.
FITTED_PER_CLASS = 6000
SMOOTHING = 1.0
PENALTY = 1.0
EPOCHS = 20
#: Steepness of the score around the decision boundary.
STEEPNESS = 6.0
MIX = np.uint64(0x9E3779B97F4A7C15 | 1)


def _coded(word: str) -> bytes:
    """A word's hash and a hash of its shape, which keeps case, digits and marks but no letters."""
    shape, last = [], ""
    for c in word:
        kind = ("a" if c.islower() else "A" if c.isupper() else "o") if c.isalpha() else "0" if c.isdigit() else c
        if kind != last:
            shape.append(kind)
            last = kind
    letters = "".join(filter(str.isalnum, word)).lower() or word
    return np.array([xxhash.xxh32_intdigest(letters), xxhash.xxh32_intdigest("".join(shape)[:12])], "<u4").tobytes()


@lru_cache(maxsize=1)
def _codes() -> WordMemo:
    return WordMemo(_coded)


def _numbered(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * MIX
    return ((mixed ^ mixed >> np.uint64(29)) * MIX >> np.uint64(46)).astype(np.int32)


def text_features(text: str | None) -> np.ndarray:
    """Sorted numbers of the n-grams in a whole text.

    Words, pairs of words, shapes, triples of shapes, and whether words repeat
    at once; an empty text has the one n-gram "no words".
    """
    words = (text or "").split()
    if not words:
        return _numbered(np.zeros(1, np.uint64), 0)
    code = np.frombuffer(b"".join(map(_codes().__getitem__, words)), "<u4").reshape(-1, 2).astype(np.uint64)
    word, shape = code[:, 0], code[:, 1]
    again = (word[1:] == word[:-1]).astype(np.uint64)
    three = (shape[:-2] * MIX + shape[1:-1]) * MIX + shape[2:] + again[1:] + np.uint64(2) * again[:-1]
    return np.unique(np.concatenate([
        _numbered(word, 1), _numbered(word[:-1] * MIX + word[1:], 2), _numbered(shape, 3),
        _numbered(three, 4), _numbered(again, 5)]))


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        scaled = self.ratios[features]
        return float(scaled @ self.weights[features] / max(np.sqrt(scaled @ scaled), 1e-9) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-STEEPNESS * self.margin(text_features(text)))))


def fit_linear_svm(rows: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
                   penalty: float = PENALTY, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the hinge loss, one dual variable at a time.

    Each row is its feature numbers; their values are the ratios, scaled to length 1
    when a row's turn comes, as all of them would take much more memory.  Classes
    weigh the same.
    """
    def values(k: np.ndarray) -> np.ndarray:
        scaled = ratios[k]
        return scaled / max(np.sqrt(scaled @ scaled), 1e-9)

    sign = np.where(labels > 0, 1.0, -1.0)
    share = np.where(labels > 0, (labels > 0).mean(), (labels <= 0).mean())
    most = penalty / (2 * np.maximum(share, 1e-9))
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    squares = [float(v @ v) + 1 for v in map(values, rows)]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        changed = 0.0
        for i in order.permutation(len(rows)):
            k, v = rows[i], values(rows[i])
            slope = sign[i] * (v @ weights[k] + bias) - 1
            step = min(max(dual[i] - slope / squares[i], 0.0), most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[k] += step * sign[i] * v
                bias += step * sign[i]
                changed = max(changed, abs(step))
        if changed < 1e-3:
            break
    return weights, bias


def learn_quality(docs: DataFrame, labels: DataFrame, fitted_per_class: int = FITTED_PER_CLASS) -> QualityModel:
    """Fit on the documents that have a label (columns doc_id, quality).

    The n-gram ratios come from all of them.  The linear model is fitted on at
    most `fitted_per_class` documents of each class, chosen by a hash of doc_id.
    Rows that repeat a doc_id's label count once, with the majority's label.
    With one class only, every text scores as that class.
    """
    # Labels of other documents must not decide which ones are fitted.
    known = labels.filter("quality IS NOT NULL").join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi").groupBy(
        "doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
    fitted = None
    for quality in (0, 1):
        own = (known.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id")
               .limit(fitted_per_class).select("doc_id", F.lit(True).alias("fitted")))
        fitted = own if fitted is None else fitted.unionByName(own)
    marked = known.join(fitted, "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros((2, FEATURES), np.int64), [0, 0]
        for batch in batches:
            kept = []
            for text, quality, chosen in zip(batch["text"], batch["quality"], batch["fitted"]):
                features = text_features(text)
                seen[quality][features] += 1
                n[quality] += 1
                if chosen is True:
                    kept.append((-1, quality, 0, features.tobytes()))
            yield pd.DataFrame(kept, columns=["feature", "bad", "good", "row"])
        used = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"feature": used, "bad": seen[0][used], "good": seen[1][used], "row": None})
        yield pd.DataFrame({"feature": [FEATURES], "bad": n[:1], "good": n[1:], "row": None})

    # Labels grow with the documents, so they are never sent to every task.
    found = materialize(docs.join(marked.hint("merge"), "doc_id").select("text", "quality", "fitted")
                        .mapInPandas(count, "feature int, bad bigint, good bigint, row binary"))
    sums = found.filter("feature >= 0").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = np.full((2, FEATURES + 1), SMOOTHING)
    table = sums.toArrow().to_pandas()  # a Python object for each value would fill the driver's memory
    counts[:, table["feature"]] += table[["bad", "good"]].to_numpy(float).T
    shares = counts[:, :-1] / counts[:, -1:]
    ratios = np.log(shares[1] / shares[0])
    ratios[counts[:, :-1].sum(axis=0) <= 2 * SMOOTHING] = 0
    rows = found.filter("feature < 0").select("bad", "row").toArrow().to_pandas().sort_values(["bad", "row"])
    if rows["bad"].nunique() < 2:
        return QualityModel(ratios, np.zeros(FEATURES), 1.0 if rows["bad"].eq(1).any() or rows.empty else -1.0)
    vectors = [np.frombuffer(row, np.int32) for row in rows["row"]]
    return QualityModel(ratios, *fit_linear_svm(vectors, rows["bad"].to_numpy(), ratios))


def quality_score(spark: SparkSession, text: str, model: QualityModel) -> Column:
    """Quality of a text column, from 0 to 1; the whole text counts, and NULL scores like an empty text."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype=float)

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add score (0 to 1, higher for better) and predicted (1 from 0.5 on), in place of columns of these names."""
    return docs.withColumn("score", quality_score(docs.sparkSession, "text", model)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
