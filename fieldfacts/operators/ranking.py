"""Exact order statistics without gathering a group into one task.

A median over a group that holds a tenth of all rows cannot be computed by
sorting the group in one task. Instead values are counted per (group, bin);
running counts over the bins of a group (a few thousand rows at most) locate
the bin holding the wanted rank. The search repeats once inside that bin with
bins a thousand times narrower, and only the distinct values of the final
narrow bin, with their counts, are ordered. Work per task is bounded by the
bins and by the distinct values of one narrow bin, never by the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# How much narrower the second-level bins are than the first.
REFINE = 1024


def _locate(counts: DataFrame, targets: DataFrame, keys: list[str], bin_col: str, rank: str) -> DataFrame:
    """For each group, the bin holding rank ``rank`` and the rank within that bin."""
    w = Window.partitionBy(*keys).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_n").over(w))
    cond = [counts[k].eqNullSafe(targets[f"_t_{k}"]) for k in keys]
    return (counts.join(targets, cond, "inner")
            .where((F.col("_cum") - F.col("_n") < F.col(rank)) & (F.col(rank) <= F.col("_cum")))
            .select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(bin_col).alias(f"_hit_{bin_col}"),
                    (F.col(rank) - (F.col("_cum") - F.col("_n"))).alias(rank)))


def value_at_rank(rows: DataFrame, targets: DataFrame, keys: list[str], value: str,
                  rank: str, bin_width: float = 1.0) -> DataFrame:
    """The ``rank``-th smallest ``value`` (1-based) of each group.

    ``rows`` holds ``keys`` and a non-null ``value``; ``targets`` holds ``keys``
    and the wanted ``rank`` per group. Returns ``keys`` and ``value``. Group keys
    compare null-safely, so a NULL key is its own group.
    """
    fine = bin_width / REFINE
    binned = rows.select(*keys, value, F.floor(F.col(value) / bin_width).alias("_b1"),
                         F.floor(F.col(value) / fine).alias("_b2"))
    t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(rank).alias("_k"))

    # Level 1: the coarse bin holding the rank.
    c1 = binned.groupBy(*keys, "_b1").agg(F.count(F.lit(1)).alias("_n"))
    hit1 = _locate(c1, t, keys, "_b1", "_k")
    cond = [binned[k].eqNullSafe(hit1[f"_t_{k}"]) for k in keys] + [binned["_b1"] == hit1["_hit__b1"]]
    in1 = binned.join(hit1, cond, "inner").select(*keys, value, "_b2", "_k")

    # Level 2: the fine bin within it.
    c2 = in1.groupBy(*keys, "_b2").agg(F.count(F.lit(1)).alias("_n"))
    t2 = hit1.select(*[f"_t_{k}" for k in keys], "_k")
    hit2 = _locate(c2, t2, keys, "_b2", "_k")
    cond = [in1[k].eqNullSafe(hit2[f"_t_{k}"]) for k in keys] + [in1["_b2"] == hit2["_hit__b2"]]
    in2 = in1.drop("_k").join(hit2, cond, "inner").select(*keys, value, "_k")

    # Distinct values of the fine bin with their counts; the rank falls on one of them.
    c3 = in2.groupBy(*keys, value, "_k").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    c3 = c3.withColumn("_cum", F.sum("_n").over(w))
    return c3.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))) \
             .select(*keys, value)


def with_previous(rows: DataFrame, keys: list[str], time: str, *values: str) -> DataFrame:
    """Add ``before``: ``time`` and ``values`` of the row before, by ``time`` and ``values``, with the same ``keys``.

    Rows are ordered within a day, and each day starts from the last row of the days before. So the
    rows of a very busy key are spread over many tasks. Rows with a null key have no place here.
    """
    held = F.struct(time, *values)
    rows = rows.withColumn("_day", F.to_date(time))
    days = rows.groupBy(*keys, "_day").agg(F.max(held).alias("_last"))
    days = days.select(*keys, "_day", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")).alias("_earlier"))
    within = Window.partitionBy(*keys, "_day").orderBy(time, *values)
    return rows.withColumn("_before", F.lag(held).over(within)).join(days, [*keys, "_day"]) \
               .withColumn("before", F.coalesce("_before", "_earlier")).drop("_day", "_before", "_earlier")
