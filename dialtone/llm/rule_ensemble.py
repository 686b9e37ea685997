"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown one after the other on what the ones before leave
unexplained.  Every path from a root to a node is a rule, a conjunction of
comparisons like `capitals > 0.31 and words <= 80`.  A logistic regression with
an absolute-value penalty then weighs all rules at once and sets most weights
to zero.  What remains is compiled into one column expression, so scoring is a
plain projection in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import words

FEATURES = ["words", "word_length", "symbols", "capitals", "marks", "digits", "distinct", "line_repeats"]
SAMPLE = 20_000  # labelled texts that the model is fitted on, at most; they are chosen by a hash of their id
TREES, DEPTH, CUTS, LEAST = 24, 3, 24, 20
PENALTY, STEPS = 0.002, 400
THRESHOLD = 0.7

Test = tuple[int, bool, float]  # feature, above, limit


def statistics(text: Column) -> Column:
    """The features of a text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of(found: Column, lines: Column) -> Column:
        n = F.size(found)
        size = F.greatest(F.length(text), F.lit(1))
        share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / size
        distinct = F.size(F.array_distinct(found)) / F.greatest(F.sqrt(n.cast("double")), F.lit(1.0))
        return F.struct(
            F.log1p(n).alias("words"), (size / F.greatest(n, F.lit(1))).alias("word_length"),
            share("[^#*$%&|<>]+").alias("symbols"), share("[^\\p{Lu}]+").alias("capitals"), share("[^!?]+").alias("marks"),
            share("[^0-9]+").alias("digits"), (distinct / F.greatest(F.sqrt(n.cast("double")), F.lit(1.0))).alias("distinct"),
            (1 - F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))).alias("line_repeats"))

    both = F.array(F.struct(words(text).alias("w"), F.split(text, "\n").alias("l")))
    return F.transform(both, lambda x: of(x["w"], x["l"]))[0]


@dataclass(frozen=True)
class Rules:
    bias: float
    weighed: list[tuple[float, tuple[Test, ...]]]
    learned: bool = True  # false without any labelled text

    def column(self, stats: str) -> Column:
        """The probability of good quality as an expression over the struct column `stats`."""
        total = F.lit(self.bias)
        for weight, tests in self.weighed:
            fits = F.lit(True)
            for feature, above, limit in tests:
                value = F.col(f"{stats}.{FEATURES[feature]}")
                fits = fits & (value > limit if above else value <= limit)
            total = total + F.when(fits, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def covers(tests: tuple[Test, ...], x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for feature, above, limit in tests:
        out &= (x[:, feature] > limit) == above
    return out


def _grow(x: np.ndarray, rest: np.ndarray, rows: np.ndarray, path: tuple[Test, ...], found: set, value: np.ndarray) -> None:
    """Split by the cut that explains most of `rest`; every node's path is a rule, and leaves write their mean to `value`."""
    value[rows] = rest[rows].mean()
    if len(path) == DEPTH or len(rows) < 2 * LEAST:
        return
    best = (1e-9, None)
    total = rest[rows].sum()
    for feature in range(x.shape[1]):
        column = x[rows, feature]
        for limit in np.unique(np.quantile(column, np.linspace(0.02, 0.98, CUTS))):
            above = column > limit
            n = int(above.sum())
            if LEAST <= n <= len(rows) - LEAST:
                part = rest[rows][above].sum()
                gain = part ** 2 / n + (total - part) ** 2 / (len(rows) - n) - total ** 2 / len(rows)
                if gain > best[0]:
                    best = (gain, (feature, float(limit)))
    if best[1]:
        feature, limit = best[1]
        for above in (True, False):
            to = path + ((feature, above, limit),)
            found.add(to)
            _grow(x, rest, rows[(x[rows, feature] > limit) == above], to, found, value)


def fit(x: np.ndarray, y: np.ndarray) -> Rules:
    """Fit the ensemble on features `x` and labels `y` (0 or 1)."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return Rules(float(np.log(share / (1 - share))), [], learned=len(y) > 0)
    rng, found, score = np.random.default_rng(0), set(), np.zeros(len(y))
    for _ in range(TREES):
        rest, value = y - 1 / (1 + np.exp(-score)), np.zeros(len(y))
        tests: set = set()
        _grow(x, rest, np.sort(rng.choice(len(y), max(1, min(len(y), 4000)), replace=False)), (), tests, value)
        found |= tests
        leaves = [t for t in tests if not any(o[: len(t)] == t and len(o) > len(t) for o in tests)]
        for t in leaves:
            rows = covers(t, x)
            score[rows] += 2.0 * rest[rows].mean() if rows.any() else 0.0
    rules = sorted(found)
    m = np.column_stack([covers(t, x) for t in rules]).astype(np.float64) if rules else np.zeros((len(y), 0))
    # accelerated proximal gradient steps; the bias is not penalised
    w, b, v, c, t = np.zeros(m.shape[1]), 0.0, np.zeros(m.shape[1]), 0.0, 1.0
    step = 4 / max(np.linalg.norm(m, 2) ** 2 / len(y) + 1, 1)
    for _ in range(STEPS):
        off = 1 / (1 + np.exp(-(m @ v + c))) - y
        to = v - step * (m.T @ off) / len(y)
        new, bias = np.sign(to) * np.maximum(np.abs(to) - step * PENALTY, 0), c - step * off.mean()
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        v, c = new + (t - 1) / after * (new - w), bias + (t - 1) / after * (bias - b)
        w, b, t = new, bias, after
    return Rules(float(b), [(float(a), r) for a, r in zip(w, rules, strict=True) if abs(a) > 1e-6])


def learn(docs: DataFrame, labels: DataFrame) -> Rules:
    """Fit on labelled texts: `labels` has doc_id and quality (1 or 0; null for unknown)."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(statistics(F.col("text")).alias("s"), "quality", "doc_id")
    rows = sorted((r.doc_id, r.quality, *r.s) for r in texts.select("doc_id", "quality", "s").collect())
    if not rows:
        return fit(np.zeros((0, len(FEATURES))), np.zeros(0))
    table = np.array([r[1:] for r in rows], float)
    return fit(table[:, 1:], table[:, 0])


def score(docs: DataFrame, rules: Rules) -> DataFrame:
    """`docs` as a struct column `row`, with score and predicted (1 from a score of 0.7).

    Null and empty texts are scored by the same rules; repeated rows alike.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), statistics(F.col("text")).alias("s"))
    return rows.select("row", rules.column("s").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
