"""Positions and running totals over a whole table in order, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeris.session import stored


def running_total(rows: DataFrame, value: str, order: list[str], within: list[str] = (), name: str = "before") -> DataFrame:
    """Add `name`: the sum of `value` over all rows before each one in `order`, separately for each `within`.

    Rows are dealt to partitions by ranges of (within, order). Each partition's totals are summed first,
    then the rows inside it, so no task sees more than a range whatever the size of a group. `order` must
    tell rows apart, or rows that it does not tell apart take their turns in any order. NULL values of
    `within` form a group of their own.
    """
    part = "__part"
    ranged = stored(
        rows.repartitionByRange(*within, *order).withColumn(part, F.spark_partition_id()), "running-total"
    )
    totals = ranged.groupBy(*within, part).agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *(F.col(c).alias(f"__{c}") for c in within),
        F.col(part).alias("__of"),
        F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__earlier"),
    )
    inside = Window.partitionBy(part, *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = ranged.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.col(part) == F.col("__of")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    return own.join(totals, same).withColumn(name, F.col("__earlier") + F.col("__inside")).select(*rows.columns, name)
