"""A lookup join that stays balanced when a few keys hold a large share of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than 1/HOT_KEY_DIVISOR of all fact rows.  By
# pigeonhole there are fewer than HOT_KEY_DIVISOR such keys, which bounds the
# broadcast side below.
HOT_KEY_DIVISOR = 1000


def hot_key_split_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    divisor: int = HOT_KEY_DIVISOR,
) -> DataFrame:
    """Inner-join ``facts`` to ``lookup`` on ``key`` without a skewed shuffle partition.

    ``lookup`` has one row per key and a ``weight`` column giving how many fact
    rows carry that key (for example a customer's purchase count).  Keys holding
    more than ``1/divisor`` of all rows are joined by broadcasting just their
    lookup rows -- fewer than ``divisor`` rows, whatever the data size -- and
    every other key goes through the ordinary shuffle join, which then has no
    hot partition.  Both halves are planned lazily; nothing is collected.
    """
    total = lookup.agg(F.sum(weight).alias("_total"))
    hot = (
        lookup.crossJoin(F.broadcast(total))
        .where(F.col(weight) * F.lit(divisor) > F.col("_total"))
        .drop("_total")
    )
    value_cols = [c for c in lookup.columns if c != key]
    hot_marked = hot.select(key, *[F.col(c).alias(f"_hot_{c}") for c in value_cols], F.lit(True).alias("_hot"))
    marked = facts.join(F.broadcast(hot_marked), key, "left")
    hot_rows = marked.where(F.col("_hot")).select(
        *facts.columns, *[F.col(f"_hot_{c}").alias(c) for c in value_cols]
    )
    cold_rows = marked.where(F.col("_hot").isNull()).select(*facts.columns).join(lookup, key)
    return hot_rows.unionByName(cold_rows.select(*facts.columns, *value_cols))
