"""Personal data in text: spans proposed freely and chosen by boosted trees.

Spans of a strict format (see `strict_spans`) are always taken.  Loose patterns
propose more: addresses that are spelled out, numbers without a country code or
with other separators.  Gradient-boosted trees score each proposal from its
format and its surroundings.  They learn from the corpus itself: proposals that
are also strict spans against proposals that break a rule of their kind, such as
a check digit, and against plain text that is shaped like an address.  A kind's
threshold is the lowest score from which held-out proposals were right often
enough; below it, a proposal is dropped.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, fields
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, end int, strict boolean>>"

DEPTH = 3
#: Each part of the examples is scored by trees that learned from the others.
PARTS = 3
#: Trees split between these: all numbers up to 64, then sixteen for each doubling.
STEPS = np.concatenate([np.arange(-1, 64), *((16 + np.arange(16)) * 2**k for k in range(2, 28))])
MOST_FEATURES = 16
UNIT = 2.0**20
#: Thresholds are multiples of one in so many.
SCORES = 10_000

_DIGIT = re.compile(r"[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),  # a run of digits is read once
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Loose patterns start at a word's beginning and have bounded repeats, so long texts take linear time.
_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\s?(?:@|[\[(]at[\])])\s?[\w-]{1,63}"
                        r"(?:\s?(?:\.|[\[(]dot[\])])\s?[\w-]{1,63}){1,4}", re.I),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,4}(?:\.[0-9]{1,4}){3}(?![\w.]?[0-9])"),
    "card": re.compile(r"(?<![\w+])[0-9]{3,6}(?:[ ./-]?[0-9]{2,6}){2,5}(?![0-9])"),
    "phone": re.compile(r"(?<![\w.])(?:\+|00)?(?:[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
}
_AT = re.compile(r"\s?(?:@|[\[(]at[\])])\s?|\s", re.I)
#: Words over a sentence's end and numbers after a word look like an address, but for the at sign and a domain.
_NO_ADDRESS = (re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+\s[\w-]{1,63}+\.\s[\w-]{1,63}"),
               re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+\s[0-9]{1,63}+(?:\.[0-9]{1,63}+){1,4}(?!\w)"))
_NEAR = ("mail", "phone", "tel", "call", "fax", "card", "visa", "address", "server", "host", "contact", "mobil")
_IP, _APART, _SENTENCE_END = re.compile(r"\bip\b"), re.compile(r"[\W_]+"), re.compile(r"\w\.\s")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    digits = "".join(_DIGIT.findall(text))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of an address, found from each @ so that long words cost no more."""
    at, taken = text.find("@"), 0
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            taken = m.end()
            yield Span(start, taken, "email")
        at = text.find("@", max(at + 1, taken))


def strict_spans(text: str) -> list[Span]:
    """Addresses, IPv4 addresses, card numbers and international phone numbers, by kind.

    Matches of one kind do not overlap; one that breaks its kind's rule is dropped.
    """
    found = list(_emails(text))
    if _DIGIT.search(text):
        for kind, pattern in _STRICT.items():
            if kind != "phone" or "+" in text:
                found += [Span(*m.span(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def proposals(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found = []
    if "@" in text or "(at" in text.lower() or "[at" in text.lower():
        found += [Span(*m.span(), "email") for m in _LOOSE["email"].finditer(text)]
    if _DIGIT.search(text):
        for kind in KINDS[1:]:
            found += [Span(*m.span(), kind) for m in _LOOSE[kind].finditer(text)]
    return found


def _announced(before: str) -> bool:
    """Whether a word before a proposal says what follows."""
    before = before.lower()
    return any(word in before for word in _NEAR) or "ip" in before and bool(_IP.search(before))


def span_features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal, without what only the strict format has."""
    own, before, after = text[span.start:span.end], text[max(0, span.start - 24):span.start], text[span.end:span.end + 12]
    if span.kind == "email":
        local, domain = _AT.split(own, maxsplit=1)
        return [len(local), float(_APART.split(domain.rstrip(")]"))[-1].isalpha()),
                len(_SENTENCE_END.findall(domain)), float(_announced(before)), float(after[:1].isspace() or not after)]
    digits = "".join(_DIGIT.findall(own))
    groups = re.findall(r"\w+", own)
    return [
        len(own), len(digits), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), len(set(re.findall(r"[^\w]", own))), own.count("."), own.count(" "),
        float(span.kind == "card" and _luhn(digits)), max((int(g) for g in groups if g.isdecimal() and len(g) < 5), default=-1),
        len(groups[-1]) if groups else 0, float(_announced(before)), float(before[-1:].isspace() or not before),
        float(after[:1].isspace() or not after), float(before[-2:-1].isalpha()), float(bool(_DIGIT.search(after))),
    ]


@dataclass
class Trees:
    """Regression trees on the logistic loss, one a row.

    Node k leads to node 2k up to its border of a feature and to node 2k + 1 above.
    Nodes that do not split lead to 2k always.
    """
    feature: np.ndarray
    border: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, trees: int) -> Trees:
        return cls(np.zeros((trees, 2**DEPTH), int), np.full((trees, 2**DEPTH), np.inf), np.zeros((trees, 2 * 2**DEPTH)))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        first = np.arange(len(self.feature)) * 2**DEPTH
        row = np.arange(len(rows))[:, None] * rows.shape[1]
        node = np.ones((len(rows), len(first)), int)
        for _ in range(DEPTH):
            at = first + node
            node = 2 * node + (rows.take(row + self.feature.take(at)) > self.border.take(at))
        return node

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.value.take(np.arange(len(self.value)) * 2 * 2**DEPTH + self.leaves(rows)).sum(axis=1)

    def chance(self, rows: np.ndarray) -> np.ndarray:
        return _chance(self.raw(rows))


def _chance(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-raw))


class Examples(NamedTuple):
    """Different examples of one kind, by position in KINDS.

    They have the steps of their features, a part, and the number of wrong and right ones.
    """
    kind: int
    steps: np.ndarray
    part: np.ndarray
    n: np.ndarray


def _dealt(examples: DataFrame) -> DataFrame:
    """Examples with a `part`, dealt in turn over their order."""
    # The upper bits of a place are a partition's number, and the lower 33 count its rows.
    partition, row = F.shiftright("place", 33).cast("int"), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = dict(examples.groupBy(partition).count().collect())
    firsts = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0)))])
    return examples.withColumn("part", (row + F.get(F.lit([int(k) for k in firsts % PARTS]), partition)) % PARTS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Examples]:
    for batch in batches:
        for kind, name in enumerate(KINDS):
            own = batch.filter(pc.equal(batch["kind"], name))
            if len(own):
                features = pc.list_flatten(own["features"]).to_numpy(zero_copy_only=False).reshape(len(own), -1)
                yield Examples(kind, np.searchsorted(STEPS, features, side="right") - 1, own["part"].to_numpy(),
                               np.stack([own[n].to_numpy() for n in ("wrong", "right")], axis=1).astype(float))


def _by_key(keys: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Different keys in order, and the sums of each one's values."""
    found, at = np.unique(keys, return_inverse=True)
    return np.stack([found, *(np.bincount(at, v) for v in values)])


def _both(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _by_key(*np.hstack([a, b]))


def _add(examples: DataFrame, sums: Callable[[Examples], np.ndarray]) -> np.ndarray:
    """Sums by key over all examples."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = map(sums, _blocks(batches))
        for first in parts:
            yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(reduce(_both, parts, first))]})

    return reduce(_both, (pickle.loads(r.sums) for r in examples.mapInArrow(add, "sums binary").collect()))


def _split(node: np.ndarray, rate: float) -> tuple[int, float, float, float]:
    """Feature and border that lower the loss most, and the shortened Newton steps of both sides.

    `node` has the slope and bend of the loss by feature and step.
    """
    def gain(s: np.ndarray | float, b: np.ndarray | float):
        return s * s / (b + 1.0)

    feature, step = np.divmod(node[0].astype(int), len(STEPS))
    slope, bend = node[1:, feature == 0].sum(axis=1)
    below = np.cumsum(node[1:], axis=1) - feature * np.array([[slope], [bend]])  # every feature has the same total
    won = gain(*below) + gain(slope - below[0], bend - below[1]) - gain(slope, bend)
    won[np.append(feature[1:] != feature[:-1], True)] = 0
    k = int(won.argmax())
    if won[k] <= 1e-6:
        return 0, np.inf, rate * slope / (bend + 1.0), 0.0
    (s, b), border = below[:, k], (STEPS[step[k] + 1] - 1 + STEPS[step[k + 1]]) / 2
    return int(feature[k]), border, rate * s / (b + 1.0), rate * (slope - s) / (bend - b + 1.0)


Models = dict[tuple[int, int], Trees]  # by kind and the part that is left out


def _slopes(block: Examples, weights: dict[tuple[int, int], np.ndarray], models: Models, grown: Models, level: int) -> np.ndarray:
    """Slope and bend of the loss that `models` leave, by model, node of the tree that grows, feature and step."""
    rows, width = STEPS[block.steps], block.steps.shape[1]
    out = [np.empty((3, 0))]
    for at, (kind, part) in enumerate(grown):
        used = block.part != part
        if kind != block.kind or not used.any():
            continue
        chance = models[kind, part].chance(rows[used])
        wrong, right = (block.n[used] * weights[kind, part]).T
        # Whole numbers, so that sums do not depend on their order.
        slope = np.rint((right * (1 - chance) - wrong * chance) * UNIT)
        bend = np.rint((right + wrong) * chance * (1 - chance) * UNIT)
        node = grown[kind, part].leaves(rows[used]) >> (DEPTH - level)
        keys = ((node * MOST_FEATURES + np.arange(width)) * len(STEPS) + block.steps[used]).ravel()
        found = np.flatnonzero(np.bincount(keys))
        out.append(np.stack([found + at * 2**DEPTH * MOST_FEATURES * len(STEPS),
                             *(np.bincount(keys, np.repeat(v, width))[found] for v in (slope, bend))]))
    return np.hstack(out)


def boost(examples: DataFrame, weights: dict[tuple[int, int], np.ndarray], trees: int = 40, rate: float = 0.3) -> Models:
    """Gradient boosting: each tree fits what the ones before leave unexplained.

    `weights` has those of wrong and right examples for each model.  All models
    grow together, a level with each pass over the examples.
    """
    names, models = list(weights), {name: Trees.unsplit(0) for name in weights}
    for _ in range(trees):
        grown = {name: Trees.unsplit(1) for name in names}
        for level in range(DEPTH):
            sums = _add(examples, partial(_slopes, weights=weights, models=models, grown=grown, level=level))
            sums[1:] /= UNIT
            place, sums[0] = np.divmod(sums[0], MOST_FEATURES * len(STEPS))
            for node in np.split(np.vstack([place, sums]), np.flatnonzero(np.diff(place)) + 1, axis=1):
                at, k = divmod(int(node[0, 0]), 2**DEPTH)
                tree = grown[names[at]]
                tree.feature[0, k], tree.border[0, k], *values = _split(node[1:], rate)
                if level == DEPTH - 1:
                    tree.value[0, 2 * k:2 * k + 2] = values
        models = {name: Trees(*(np.vstack([getattr(t, f.name) for t in (models[name], grown[name])]) for f in fields(Trees)))
                  for name in names}
    return models


@dataclass
class SpanModel:
    trees: dict[str, Trees] | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """Strict spans, and chosen proposals that overlap neither them nor each other."""
        text = text or ""
        found = strict_spans(text)
        taken: list[tuple[int, int]] = []  # apart from each other and in order
        for start, end in sorted((s.start, s.end) for s in found):
            if taken and start < taken[-1][1]:
                taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
            else:
                taken.append((start, end))
        out = [(s.kind, s.start, s.end, True) for s in found]
        more = [s for s in proposals(text) if s.kind in self.thresholds]
        if more:
            scores = [float(self.trees[s.kind].chance(np.array([span_features(text, s)]))[0]) for s in more]
            for _, s in sorted((-score, s) for score, s in zip(scores, more) if score >= self.thresholds[s.kind]):
                at = bisect(taken, (s.start, s.end))
                if (not at or taken[at - 1][1] <= s.start) and (at == len(taken) or s.end <= taken[at][0]):
                    taken.insert(at, (s.start, s.end))
                    out.append((s.kind, s.start, s.end, False))
        return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def _told(text: str | None) -> list[tuple[str, bool, list[float]]]:
    """Spans known to be right or wrong, with their features."""
    text = text or ""
    strict = strict_spans(text)
    places = {(s.start, s.end) for s in strict}
    rows = [(s.kind, True, span_features(text, s)) for s in strict]
    rows += [(s.kind, False, span_features(text, s)) for s in proposals(text)
             if s.kind != "email" and s not in strict and ((s.start, s.end) in places or not _valid(s.kind, text[s.start:s.end]))]
    runs = [Span(*m.span(), "email") for pattern in _NO_ADDRESS for m in pattern.finditer(text)]
    return rows + [("email", False, span_features(text, s)) for s in runs]


def _thresholds(examples: DataFrame, models: Models, further: set[str], precision: float) -> dict[str, float]:
    """Lowest score of each kind from which held-out examples were right often enough; each part is scored by trees of the others."""
    def scores(block: Examples) -> np.ndarray:
        chance = np.zeros(len(block.part))
        for part in range(PARTS):
            if (block.kind, part) in models:
                own = block.part == part
                chance[own] = models[block.kind, part].chance(STEPS[block.steps[own]])
        return _by_key(block.kind * SCORES + np.minimum(chance * SCORES, SCORES - 1).astype(int), *block.n.T)

    place, wrong, right = _add(examples, scores)[:, ::-1]
    out = {}
    for k, kind in enumerate(KINDS):
        own = place // SCORES == k
        score, n_wrong, n_right = place[own] % SCORES, np.cumsum(wrong[own]), np.cumsum(right[own])
        if (k, PARTS) in models:
            if kind in further:  # not proposals, so their number says nothing of how often one is wrong
                n_wrong *= n_right[-1] / n_wrong[-1]
            enough = score[(n_right >= precision * (n_right + n_wrong)) & (score > 0)]
            if len(enough):
                out[kind] = max(0.5, float(enough[-1]) / SCORES)
    return out


def learn_spans(docs: DataFrame, precision: float = 0.98) -> SpanModel:
    """Fit trees for each kind on all its right and wrong examples, counted by their features.

    Right and wrong examples weigh the same in total.  A kind's threshold is such
    that at least `precision` of the held-out proposals above were right.  A kind
    of number without wrong examples is told from the other kinds.  Where no
    threshold does, or without right examples, a kind gets no spans beyond the
    strict ones.
    """
    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = Counter((kind, right, tuple(features)) for text in batch["text"] for kind, right, features in _told(text.as_py()))
            if n:
                kinds, rights, features = zip(*n)
                yield pa.RecordBatch.from_pydict({"kind": kinds, "right": rights, "features": pa.array(features, pa.list_(pa.float64())),
                                                  "n": list(n.values())})

    counted = materialize(docs.select("text").mapInArrow(told, "kind string, right boolean, features array<double>, n bigint")
                          .groupBy("kind", "right", "features").agg(F.sum("n").alias("n")))
    there = {(r.kind, r.right) for r in counted.select("kind", "right").distinct().collect()}
    others = {kind for kind in KINDS[1:] if (kind, False) not in there}
    examples = counted
    for kind in others:
        examples = examples.unionByName(counted.filter(F.col("right") & ~F.col("kind").isin(kind, "email"))
                                        .withColumns({"kind": F.lit(kind), "right": F.lit(False)}))
    examples = examples.groupBy("kind", "features").agg(
        *(F.sum(F.when(F.col("right") == right, F.col("n")).otherwise(0)).alias(name)
          for name, right in (("wrong", False), ("right", True))))
    if not there:
        return SpanModel()
    # Right ones first, so that each part gets its share of them.
    ordered = (examples.orderBy("kind", F.col("right") == 0, "features").withColumn("place", F.monotonically_increasing_id())
               .coalesce(docs.sparkSession.sparkContext.defaultParallelism))
    # Stored first, or the plan of each of the many passes would repeat how the examples were made.
    kept = materialize(ordered).persist()
    examples = _dealt(kept)
    weights = _weights(examples)
    models = boost(examples, weights) if weights else {}
    thresholds = _thresholds(examples, models, {"email", *others}, precision) if models else {}
    kept.unpersist()
    return SpanModel({kind: models[KINDS.index(kind), PARTS] for kind in thresholds}, thresholds) if thresholds else SpanModel()


def _weights(examples: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Weights of wrong and right examples for a model without each part, and one of all parts, where there are both."""
    kind_part, *sums = _add(examples, lambda b: _by_key(b.kind * PARTS + b.part, *(b.n > 0).T, *b.n.T))
    different, n = np.array(sums[:2]), np.array(sums[2:])
    out = {}
    for kind in range(len(KINDS)):
        for part in range(PARTS + 1):
            used = (kind_part // PARTS == kind) & (kind_part % PARTS != part)
            total = n[:, used].sum(axis=1)
            if total.all():
                out[kind, part] = different[:, used].sum() / 2 / total
    return out


def find_spans(text: Column, model: SpanModel) -> Column:
    """Personal data in whole texts as an array of (kind, start, end, strict), by position in code points."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(model.spans, na_action=None)

    return spans(text)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Put [EMAIL], [IP], [CARD] or [PHONE] in the place of personal data in text; NULL stays NULL.

    Overlapping spans become one, named after the first.
    """
    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> str | None:
            parts, at = [], 0
            for kind, start, end, _ in model.spans(text):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            return text if not at else "".join(parts) + text[at:]

        return texts.map(of, na_action=None)

    return docs.withColumn("text", without("text"))
