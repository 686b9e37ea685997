"""What catalog numbers are worth, learnt from the prices of other numbers.

The model is a table of median log prices at four levels, each finer than the
one before: all numbers, the kind of number, how often its local number repeats
a digit, and its area code.  A number's worth starts at the overall median and
moves towards each finer median the more numbers that one rests on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.states import small_side

KIND = ["country_code", "country", "type", "source"]
LEVELS = [[], KIND, [*KIND, "repeats"], [*KIND, "repeats", "area_code"]]
PRIOR_NUMBERS = 50  # a group of this many numbers counts as much as the coarser estimate
HELD_OUT = "coalesce(endswith(local_number, '7'), false)"
PRICED = "price > 0"


def _repeats() -> Column:
    """How often the local number's commonest digit occurs."""
    digits = [F.length(F.regexp_replace(F.coalesce("local_number", F.lit("")), f"[^{d}]", "")) for d in range(10)]
    return F.greatest(*digits).cast("string")


def _group_keys() -> Column:
    return F.array(*[F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in level]) for level in LEVELS])


def learn(catalog: DataFrame) -> DataFrame:
    """(level, group_key, numbers, log_price) from the priced rows that are not held out."""
    rows = catalog.where(f"not {HELD_OUT} and {PRICED}").withColumn("repeats", _repeats())
    keyed = rows.select(F.posexplode(_group_keys()).alias("level", "group_key"), F.log(F.col("price").cast("double")).alias("log_price"))
    return keyed.groupBy("level", "group_key").agg(
        F.count(F.lit(1)).alias("numbers"), F.percentile_approx("log_price", 0.5).alias("log_price"))


def appraise(catalog: DataFrame, model: DataFrame) -> DataFrame:
    """Per row: catalog_id, price, appraisal and their ratio; one dollar if the model has seen no price at all."""
    rows = catalog.withColumn("repeats", _repeats()).select(
        "catalog_id", "price", _group_keys().alias("keys"), F.lit(0.0).alias("worth"))
    model = small_side(model)
    for level in range(len(LEVELS)):
        found = model.where(F.col("level") == level).select(
            F.col("group_key").alias("key"), F.col("numbers").alias("n"), F.col("log_price").alias("median"))
        prior = PRIOR_NUMBERS if level else 0
        moved = (F.col("n") * F.col("median") + prior * F.col("worth")) / (F.col("n") + prior)
        rows = rows.withColumn("key", F.col("keys")[level]).join(found, "key", "left").withColumn(
            "worth", F.coalesce(moved, "worth")).drop("key", "n", "median")
    return rows.select("catalog_id", "price", F.exp("worth").alias("appraisal"),
                       (F.col("price").cast("double") / F.exp("worth")).alias("ratio"))


def held_out_error(catalog: DataFrame, model: DataFrame) -> DataFrame:
    """One row: held-out numbers with a price, the mean error of their log appraisal, and that of the overall median."""
    tested = appraise(catalog.where(f"{HELD_OUT} and {PRICED}"), model)
    overall = model.where("level = 0").select(F.col("log_price").alias("median"))
    price = F.log(F.col("price").cast("double"))
    return tested.join(F.broadcast(overall)).agg(
        F.count(F.lit(1)).alias("numbers"), F.avg(F.abs(F.log("appraisal") - price)).alias("error"),
        F.avg(F.abs(F.col("median") - price)).alias("median_error"))
