"""Ranks over a whole table that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize


def with_rank(df: DataFrame, *order: Column | str) -> DataFrame:
    """Adds ``rank``, 1 for the first row in ``order``, which must settle all ties.

    Sorted ranges are numbered where they lie.  What comes before a range is summed
    up from a table with one row for each of them.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranges.withColumn("_number", F.monotonically_increasing_id()))
    # The upper bits of the number tell the partition, the lower ones the row in it.
    stored = stored.withColumn("_range", F.shiftright("_number", 33))
    rows = stored.groupBy("_range").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    before = rows.select("_range", earlier.alias("_before"))
    place = F.col("_number").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return stored.join(F.broadcast(before), "_range").select(*df.columns, place.alias("rank"))
