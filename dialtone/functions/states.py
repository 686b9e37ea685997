"""State and region resolution against the state dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_, strip


def name_key(c: Column | str) -> Column:
    """Lower case with every run of white space made one space, ends stripped."""
    return F.lower(F.regexp_replace(strip(c), r"(?U)\s+", " "))


# A state dimension above this many rows is joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 100_000


def small_side(dim: DataFrame) -> DataFrame:
    """`dim` marked for broadcast once its row count is checked to be within `MAX_BROADCAST_ROWS`.

    The state dimension is fixed (69 rows), so counting it is a trivial job;
    a larger table passed in its place is joined by shuffle instead.
    """
    return F.broadcast(dim) if dim.count() <= MAX_BROADCAST_ROWS else dim


def enrich_states(df: DataFrame, state_col: str, states: DataFrame, prefix: str = "") -> DataFrame:
    """Add `state_code` and `state_name` for a code or full name in `state_col`.

    A code match (case-insensitive) wins over a name match (case and extra
    white space ignored); unknown or empty input gives two empty strings.
    The dimension is small and fixed (states, DC, territories, Canadian
    regions), so once its size is checked both lookups are broadcast hash
    joins and the listing side is not shuffled.
    """
    code_out, name_out = f"{prefix}state_code", f"{prefix}state_name"
    states = small_side(states)
    by_code = states.select(
        F.upper(F.col("state_code")).alias("_code_key"), F.col("state_code").alias("_c1"), F.col("state_name").alias("_n1")
    )
    by_name = states.select(
        name_key("state_name").alias("_name_key"), F.col("state_code").alias("_c2"), F.col("state_name").alias("_n2")
    )
    s = strip(col_(state_col))
    out = (
        df.withColumn("_code_key", F.upper(s))
        .withColumn("_name_key", name_key(col_(state_col)))
        .join(by_code, "_code_key", "left")
        .join(by_name, "_name_key", "left")
    )
    return out.withColumn(code_out, F.coalesce("_c1", "_c2", F.lit(""))).withColumn(
        name_out, F.coalesce("_n1", "_n2", F.lit(""))
    ).drop("_code_key", "_name_key", "_c1", "_c2", "_n1", "_n2")
