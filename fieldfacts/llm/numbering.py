"""Random order and gapless numbers inside groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices that each group is cut into by the top bits of the order key.
SLICE_BITS = 10


def numbered(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """``df`` with ``name``, counting from 0 along ``order`` inside each ``group``.

    ``order`` is a bigint that is spread evenly, such as a hash. Each slice is sorted
    by itself and starts where the counts of the earlier slices end. ``group`` has no nulls.
    """
    sliced = df.withColumn("_slice", F.shiftright(order, 64 - SLICE_BITS))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").count()
              .select(group, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(order))
    return (sliced.withColumn("_inside", inside).join(starts, [group, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_inside") - 1).drop("_slice", "_start", "_inside"))
