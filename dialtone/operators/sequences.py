"""Per-phone sequences of observations: price changes and runs of equal prices.

Observations of one phone are ordered by `seq`.  A phone can hold a large
share of all rows, so ordering never happens over all of a phone's rows in
one task: rows are ordered within buckets of consecutive seq values, and
what crosses a bucket boundary (the last row of the previous bucket, the
last run start so far) comes from a small per-(phone, bucket) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one phone are ordered within buckets of this many consecutive seq
# values, so a phone that holds a large share of all rows is still split into
# bounded window partitions.
SEQ_BUCKET = 1 << 20


def _price_struct(c: str = "price"):
    # a struct keeps a null price apart from "no previous observation"
    return F.struct(F.col(c).alias("p"))


def price_steps(obs: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Every observation with the price before it, and whether that makes it a change.

    `obs` has seq, phone, price and crawled_at (no repeated seq).  A row's
    predecessor is the previous row of its phone in seq order: within its
    seq bucket by `lag`, else the last row of the phone's previous non-empty
    bucket.
    """
    rows = obs.withColumn("bucket", F.floor(F.col("seq") / bucket))
    ends = rows.groupBy("phone", "bucket").agg(F.max_by(_price_struct(), F.col("seq")).alias("_end"))
    ends = ends.withColumn("_before", F.lag("_end").over(Window.partitionBy("phone").orderBy("bucket")))
    rows = rows.withColumn("_prev", F.lag(_price_struct()).over(Window.partitionBy("phone", "bucket").orderBy("seq")))
    rows = rows.join(ends.select("phone", "bucket", "_before"), ["phone", "bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return rows.select("seq", "phone", "price", prev["p"].alias("previous_price"), "crawled_at",
                       (prev.isNull() | ~F.col("price").eqNullSafe(prev["p"])).alias("changed"))


def price_runs(obs: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Runs of equal price per phone: each run's price, first and last seq and time, and size.

    `obs` has seq, phone, price, crawled_at with no repeated seq.  A run
    starts at a phone's first observation and at every change of its price
    text (null differs from any text and equals null); each observation
    belongs to the latest run start at or before it.  Within a seq bucket
    both the change test (`lag`) and the run start (a running `max`) are
    windows over the same ordering; across buckets the previous bucket's
    last price and last run start come from small per-(phone, bucket) tables.
    """
    rows = obs.withColumn("bucket", F.floor(F.col("seq") / bucket))
    ends = rows.groupBy("phone", "bucket").agg(F.max_by(_price_struct(), F.col("seq")).alias("_end"))
    by_bucket = Window.partitionBy("phone").orderBy("bucket")
    ends = ends.select("phone", "bucket", F.lag("_end").over(by_bucket).alias("_before"))
    in_bucket = Window.partitionBy("phone", "bucket").orderBy("seq")
    rows = rows.join(ends, ["phone", "bucket"])
    prev = F.coalesce(F.lag(_price_struct()).over(in_bucket), F.col("_before"))
    rows = rows.withColumn("_start", prev.isNull() | ~F.col("price").eqNullSafe(prev["p"]))
    mark = F.when(F.col("_start"), F.col("seq"))
    rows = rows.withColumn("_in_bucket", F.max(mark).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    last_start = rows.groupBy("phone", "bucket").agg(F.max(mark).alias("_last"))
    carry = last_start.select(
        "phone", "bucket", F.max("_last").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    rows = rows.join(carry, ["phone", "bucket"]).withColumn("run", F.coalesce("_in_bucket", "_carry"))
    g = rows.groupBy("phone", "run").agg(
        F.max_by("price", F.col("seq")).alias("price"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("crawled_at", F.col("seq")).alias("first_crawled_at"),
        F.max_by("crawled_at", F.col("seq")).alias("last_crawled_at"),
        F.count(F.lit(1)).alias("observations"),
    )
    return g.select("phone", "price", "first_seq", "last_seq", "first_crawled_at", "last_crawled_at", "observations")
