"""Cheap estimates for dashboards at scale: distinct counts and quantiles.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
quantile summaries, so each group is reduced map-side to a small fixed-size
buffer and the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfacts.functions.formats import month_start
from fieldfacts.plans.reports import completion_hours
from fieldfacts.sources.tables import current_completed, read_table

# Relative standard deviation of the distinct-count sketches; small enough that
# every group lands within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error of at most about 1/ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_program(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active users per program and month over all three document tables."""
    parts = []
    for name, col in [("observation_submissions", "createdBy"), ("survey_submissions", "createdBy"),
                      ("projects", "userId")]:
        parts.append(read_table(spark, base, name).select(
            F.col("programId").alias("program_id"), month_start(F.col("updatedAt")).alias("month"),
            F.col(col).alias("user_id")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("user_id").isNotNull())
    return rows.groupBy("program_id", "month").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users_estimate"))


def approx_distinct_schools_by_solution(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct schools per observation solution and completion month."""
    subs = current_completed(spark, base, "observation_submissions", "solutionId", "entityId") \
        .where(F.col("entityId").isNotNull())
    return subs.groupBy(F.col("solutionId").alias("solution_id"),
                        month_start(F.col("completedDate")).alias("month")).agg(
        F.approx_count_distinct("entityId", DISTINCT_RSD).alias("schools_estimate"))


def approx_completion_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of creation-to-completion hours per solution."""
    rows = completion_hours(spark, base)
    q = F.percentile_approx("hours", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("kind", "solution_id").agg(F.count(F.lit(1)).alias("submissions"), q.alias("q"))
    return out.select("kind", "solution_id", "submissions",
                      *[F.col("q")[i].alias(n) for i, n in
                        enumerate(["p25_hours", "p50_hours", "p75_hours", "p90_hours"])])


def approx_score_quantiles_by_solution(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of completed percentage scores per solution."""
    subs = current_completed(spark, base, "observation_submissions", "solutionId",
                             "pointsBasedPercentageScore") \
        .where(F.col("pointsBasedPercentageScore").isNotNull())
    q = F.percentile_approx("pointsBasedPercentageScore", [0.5, 0.9], QUANTILE_ACCURACY)
    out = subs.groupBy(F.col("solutionId").alias("solution_id")).agg(
        F.count(F.lit(1)).alias("submissions"), q.alias("q"))
    return out.select("solution_id", "submissions", F.col("q")[0].alias("p50_score"),
                      F.col("q")[1].alias("p90_score"))
