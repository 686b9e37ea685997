"""Quality rules for texts, and robust multivariate outliers within a language and source.

The rules count what is plainly wrong with a text.  Beyond them, each text's
statistics become a vector, and each language and source gets a minimum
covariance determinant estimate: centre and covariance of the three quarters
of its texts that lie closest together, found by concentration steps from
medians and quartile ranges.  A group of few texts says little about itself, so
its estimate is drawn towards that of its language, and this towards that of
all texts, the more the fewer texts there are.  A text whose Mahalanobis
distance from its own group is far beyond what such a group holds is rejected.
Everything is DataFrame operations; what a step needs to know of a group is one
small row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.states import small_side
from ..session import materialized
from .common import kept_rows, words

WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
CORE = 0.75  # the share of a group that the estimate rests on
CORE_SCALE = 1.49  # makes the core's covariance that of a whole normal sample in four dimensions
CUT_OFF = 23.5  # chi-square with four degrees of freedom, 1 in 10,000
STEPS = 3
FEATURES = ["f_length", "f_symbols", "f_lines", "f_repeats"]
FLOORS = [0.08, 0.1, 0.13, 0.1]  # differences up to this scale count as noise in any group
PRIOR_WORDS = 50
PRIOR_ROWS = 20  # the estimate of the wider group weighs as much as that of a group of so many texts


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(found: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in the same text."""
    n = F.size(found)
    windows = F.when(n > WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)])))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        spans = let(starts, lambda s: F.transform(
            s, lambda x, k: F.coalesce(F.least(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(spans, F.lit(0), lambda a, x: a + x)

    unique = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    return F.coalesce(let(windows, lambda h: F.when(h.isNull() | unique(h), 0).otherwise(covered(h))), F.lit(0)).cast("long")


def text_statistics(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """`keep`, lang, source and the counts of each text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    base = docs.select(keep, "lang", "source", text.alias("text"), words(text).alias("found"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]"))
    return base.select(
        keep, "lang", "source", F.size("found").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", "[ \\t\\n\\x0B\\f\\r]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("twice"))).alias("lines"),
        repeated_words(F.col("found")).alias("n_repeat_words"),
    )


def _features(stats: DataFrame) -> DataFrame:
    """Counts as rates of the text's length; a few typical words are added, so that short texts stand out less."""
    n = F.col("n_words") + PRIOR_WORDS
    rates = [F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / n), F.sqrt(F.col("n_symbols") / n),
             F.sqrt(F.col("lines.twice") / (F.col("lines.n") + 5)), F.sqrt(F.col("n_repeat_words") / n)]
    group = [F.coalesce(c, F.lit("\n")).alias(f"g_{c}") for c in ("lang", "source")]
    return stats.select("*", *group, *[r.alias(f) for r, f in zip(rates, FEATURES, strict=True)])


GROUP = ["g_lang", "g_source"]
LEVEL = ["level", *GROUP]  # 0: language and source, 1: language, 2: all texts; what a level leaves open is empty


def _distance(rows: DataFrame, shapes: DataFrame, key: list[str]) -> DataFrame:
    """`rows` with the squared distance from their group's centre m0.. under the covariance c00, c10, c11, ..

    The covariance is factored into a lower triangle l, so the distance is the
    length of the vector z with l z = x - m.
    """
    k = len(FEATURES)
    for i in range(k):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{a}") * F.col(f"l{j}{a}") for a in range(j)), F.lit(0.0))
            shapes = shapes.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l{j}{j}"))
    kept = [f"m{i}" for i in range(k)] + [f"l{i}{j}" for i in range(k) for j in range(i + 1)]
    out = rows.drop("distance").join(small_side(shapes.select(*key, *kept)), key, "left")
    for i in range(k):
        rest = F.col(FEATURES[i]) - F.col(f"m{i}") - sum((F.col(f"l{i}{a}") * F.col(f"z{a}") for a in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    total = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(k)), F.lit(0.0))
    return out.withColumn("distance", total).drop(*kept, *[f"z{i}" for i in range(k)])


def _first_shape(rows: DataFrame) -> DataFrame:
    """Medians, and variances from the quartile ranges."""
    quartiles = [F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES]
    shape = rows.groupBy(*LEVEL).agg(*quartiles)
    for i, f in enumerate(FEATURES):
        spread = (F.get(f, F.lit(2)) - F.get(f, F.lit(0))) / 1.349
        shape = shape.withColumn(f"m{i}", F.get(f, F.lit(1))).withColumn(f"c{i}{i}", spread * spread + FLOORS[i] ** 2)
        for j in range(i):
            shape = shape.withColumn(f"c{i}{j}", F.lit(0.0))
    return shape


def _core_shape(rows: DataFrame) -> DataFrame:
    """Centre and covariance of each group's closest rows."""
    edge = materialized(rows.groupBy(*LEVEL).agg(F.percentile_approx("distance", CORE).alias("edge")))
    core = rows.join(small_side(edge), LEVEL).where("distance <= edge")
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    shape = core.groupBy(*LEVEL).agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in pairs])
    return shape.select(*LEVEL, *[f"m{i}" for i in range(len(FEATURES))], *[
        (F.col(f"c{i}{j}") * CORE_SCALE + (FLOORS[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in pairs])


FAILED = (f"n_words < {LEAST_WORDS} or n_repeat_words * 100 > n_words * {MOST_REPEATED_PERCENT}")


def _drawn(shapes: DataFrame, wider: DataFrame, key: list[str]) -> DataFrame:
    """`shapes` with centre and covariance drawn towards those of the `wider` group that shares their `key`."""
    values = [c for c in wider.columns if c[0] in "mc" and c[1:].isdigit()]
    wider = wider.select(*key, *[F.col(c).alias(f"wide_{c}") for c in values])
    joined = shapes.join(wider, key) if key else shapes.crossJoin(F.broadcast(wider))
    # by squares, as one odd text among a few widens their covariance enough to pass
    own = F.col("n") * F.col("n") / (F.col("n") * F.col("n") + PRIOR_ROWS ** 2)
    return joined.select(*GROUP, "n", *[(own * F.col(c) + (1 - own) * F.col(f"wide_{c}")).alias(c) for c in values])


def _group_shapes(rows: DataFrame) -> DataFrame:
    """The estimate of every language and source; texts that fail the base rules do not shape it."""
    key = lambda level, lang, source: F.struct(F.lit(level).alias("level"), lang.alias("g_lang"), source.alias("g_source"))
    lang, source, open_ = F.col("g_lang"), F.col("g_source"), F.lit("")
    levels = F.inline(F.array(key(0, lang, source), key(1, lang, open_), key(2, open_, open_)))
    sound = rows.where("not base_failed").select(levels, *FEATURES)
    shape = materialized(_first_shape(sound))
    for _ in range(STEPS):
        shape = materialized(_core_shape(_distance(sound, shape, LEVEL)))
    shape = materialized(shape.join(sound.groupBy(*LEVEL).agg(F.count(F.lit(1)).alias("n")), LEVEL))
    languages = _drawn(shape.where("level = 1"), shape.where("level = 2"), [])
    return materialized(_drawn(shape.where("level = 0"), languages, ["g_lang"]))


def _judged(rows: DataFrame, shape: DataFrame) -> DataFrame:
    return _distance(rows, shape, GROUP).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUT_OFF))


def judge(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text, lang, source): its counts, base_failed, kept and distance.

    `base_failed`: fewer than 10 words, or more than 20 percent of the words
    in repeated five-word windows.  `kept` is false for such texts and for
    outliers.  Null texts count as empty; rows without lang or source form
    groups of their own; repeated rows are judged alike.
    """
    rows = materialized(_features(text_statistics(docs)).withColumn("base_failed", F.expr(FAILED)))
    return _judged(rows, _group_shapes(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", F.col("lines.twice").cast("long").alias("n_dup_lines"),
        "n_repeat_words", "base_failed", "kept", "distance")


def keep_sound(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `judge` keeps, with all their columns; texts are not shuffled."""
    counted = lambda keep, d: _features(text_statistics(d, keep)).withColumn("base_failed", F.expr(FAILED))
    shape = _group_shapes(materialized(counted("doc_id", docs)))
    whole = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("row"))
    return kept_rows(_judged(counted("row", whole), shape), "kept")
