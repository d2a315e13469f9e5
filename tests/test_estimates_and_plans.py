"""Estimates stay within their error bounds; plans stay JVM-side and pushed down."""

import math

import pytest
from pyspark.sql import functions as F

from fieldfacts.plans import estimates, reports
from fieldfacts.plans.projects import project_facts
from fieldfacts.sources.tables import current_completed, read_table


def within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_users_estimate(spark, sf001):
    est = {(r.program_id, r.month): r.users_estimate
           for r in estimates.approx_distinct_users_by_program(spark, sf001).collect()}
    parts = [read_table(spark, sf001, t).select(F.col("programId").alias("program_id"),
                                                F.trunc(F.to_date("updatedAt"), "month").alias("month"),
                                                F.col(c).alias("u"))
             for t, c in [("observation_submissions", "createdBy"), ("survey_submissions", "createdBy"),
                          ("projects", "userId")]]
    exact = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("u IS NOT NULL") \
        .groupBy("program_id", "month").agg(F.countDistinct("u").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert within(est[(r.program_id, r.month)], r.n)


def test_distinct_schools_estimate(spark, sf001):
    est = {(r.solution_id, r.month): r.schools_estimate
           for r in estimates.approx_distinct_schools_by_solution(spark, sf001).collect()}
    exact = current_completed(spark, sf001, "observation_submissions", "solutionId", "entityId") \
        .where("entityId IS NOT NULL").groupBy(F.col("solutionId").alias("s"),
                                               F.trunc(F.to_date("completedDate"), "month").alias("m")) \
        .agg(F.countDistinct("entityId").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert within(est[(r.s, r.m)], r.n)


def _rank_ok(values, q, estimate):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(p - target) <= slack for p in positions)


def test_completion_time_quantiles(spark, sf001):
    rows = reports.completion_hours(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.kind, r.solution_id), []).append(r.hours)
    for r in estimates.approx_completion_time_quantiles(spark, sf001).collect():
        vals = groups[(r.kind, r.solution_id)]
        assert r.submissions == len(vals)
        for q, v in [(0.25, r.p25_hours), (0.5, r.p50_hours), (0.75, r.p75_hours), (0.9, r.p90_hours)]:
            assert _rank_ok(vals, q, v)


def test_score_quantiles(spark, sf001):
    subs = current_completed(spark, sf001, "observation_submissions", "solutionId", "pointsBasedPercentageScore") \
        .where("pointsBasedPercentageScore IS NOT NULL").collect()
    groups = {}
    for r in subs:
        groups.setdefault(r.solutionId, []).append(r.pointsBasedPercentageScore)
    for r in estimates.approx_score_quantiles_by_solution(spark, sf001).collect():
        vals = groups[r.solution_id]
        assert _rank_ok(vals, 0.5, r.p50_score) and _rank_ok(vals, 0.9, r.p90_score)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [project_facts, reports.submission_time_to_complete,
                                 estimates.approx_distinct_users_by_program,
                                 ])
def test_plans_have_no_python_or_cartesian_steps(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.daily_completed_submissions(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "answers" not in plan.split("ReadSchema")[1].split("\n")[0]
