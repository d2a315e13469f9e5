"""Operational reports over current submissions: progress, coverage, rankings, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldfacts.operators.places import district_of_entity
from fieldfacts.operators.ranking import value_at_rank
from fieldfacts.sources.tables import current, current_completed, current_completed_submissions, read_table

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def school_observation_history(spark: SparkSession, base: str) -> DataFrame:
    """Each school's completed observations per solution in order, with the gap in days.

    Visits are ordered within a day, and each day starts from the count and the last visit of the
    days before. So submissions without a school, or of a very busy one, are spread over many tasks.
    """
    subs = current_completed(spark, base, "observation_submissions", "entityId", "solutionId") \
        .withColumn("day", F.to_date("completedDate"))
    group = ["entityId", "solutionId"]
    within = Window.partitionBy(*group, "day").orderBy("completedDate", "_id")
    across = Window.partitionBy(*group).orderBy("day")
    days = subs.groupBy(*group, "day").agg(F.count("*").alias("n"), F.max("completedDate").alias("last")).select(
        F.col("entityId").alias("_e"), F.col("solutionId").alias("_s"), F.col("day").alias("_d"),
        (F.sum("n").over(across) - F.col("n")).alias("earlier"), F.lag("last").over(across).alias("last_before"))
    visits = subs.withColumns({"place": F.row_number().over(within), "previous": F.lag("completedDate").over(within)}) \
        .join(days, F.col("entityId").eqNullSafe(F.col("_e")) & F.col("solutionId").eqNullSafe(F.col("_s")) & (F.col("day") == F.col("_d")))
    prev = F.coalesce("previous", "last_before")
    return visits.select(
        F.col("entityId").alias("entity_id"), F.col("solutionId").alias("solution_id"),
        F.col("_id").alias("submission_id"), F.col("completedDate").alias("completed_at"),
        (F.col("earlier") + F.col("place")).cast("int").alias("visit"),
        F.when(prev.isNotNull(), ((F.unix_micros("completedDate") - F.unix_micros(prev)) / _DAY_MICROS)
               .cast("int")).alias("days_since_previous"))


def program_submission_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per program and solution: current submissions, completions, creators and schools."""
    subs = current(spark, base, "observation_submissions", "programId", "solutionId",
                   "completedDate", "createdBy", "entityId")
    agg = subs.groupBy(F.col("programId").alias("program_id"), F.col("solutionId").alias("solution_id")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count("completedDate").alias("completed"),
        F.countDistinct("createdBy").alias("creators"),
        F.countDistinct("entityId").alias("entities"))
    prog = read_table(spark, base, "programs").select(F.col("_id").alias("_p"), F.col("name").alias("program_name"))
    sol = read_table(spark, base, "solutions").select(F.col("_id").alias("_s"), F.col("name").alias("solution_name"))
    out = agg.join(prog, agg["program_id"] == prog["_p"], "left").join(sol, agg["solution_id"] == sol["_s"], "left")
    return out.select("program_id", "program_name", "solution_id", "solution_name", "submissions",
                      "completed", (F.col("completed") / F.col("submissions")).alias("completion_rate"),
                      "creators", "entities")


def solution_completion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per kind and solution: current submissions in each status and their share."""
    obs = current(spark, base, "observation_submissions", "solutionId", "status").withColumn("kind", F.lit("observation"))
    sur = current(spark, base, "survey_submissions", "solutionId", "status").withColumn("kind", F.lit("survey"))
    agg = obs.unionByName(sur).groupBy("kind", F.col("solutionId").alias("solution_id"), "status") \
             .agg(F.count(F.lit(1)).alias("submissions"))
    # One row per status of a solution: the window holds a handful of rows.
    w = Window.partitionBy("kind", "solution_id")
    return agg.withColumn("share", F.col("submissions") / F.sum("submissions").over(w))


def entity_coverage_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Per district and solution: the district's schools and those with a completed observation."""
    ents = read_table(spark, base, "entities").where(F.col("entityType") == "school")
    schools = district_of_entity(ents).where(F.col("district_id").isNotNull())
    per_district = schools.groupBy(F.col("district_id").alias("_d")).agg(F.count(F.lit(1)).alias("schools"))
    subs = current_completed(spark, base, "observation_submissions", "entityId", "solutionId") \
        .select("entityId", F.col("solutionId").alias("solution_id")).distinct()
    seen = subs.join(schools, subs["entityId"] == schools["entity_id"], "inner") \
               .groupBy("district_id", "solution_id").agg(F.countDistinct("entityId").alias("observed_schools"))
    out = seen.join(per_district, seen["district_id"] == per_district["_d"], "inner")
    return out.select("district_id", "solution_id", "schools", "observed_schools",
                      (F.col("observed_schools") / F.col("schools")).alias("coverage"))


def ecm_not_applicable_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per solution and evidence method: submissions listing it and those marking it not applicable."""
    subs = current_completed(spark, base, "observation_submissions", "solutionId", "evidencesStatus")
    rows = subs.select("_id", F.col("solutionId").alias("solution_id"),
                       F.explode("evidencesStatus").alias("e")).where(F.col("e.name").isNotNull())
    agg = rows.groupBy("solution_id", F.col("e.name").alias("method")).agg(
        F.countDistinct("_id").alias("submissions"),
        F.countDistinct(F.when(F.col("e.notApplicable"), F.col("_id"))).alias("marked_na"))
    return agg.withColumn("na_rate", F.col("marked_na") / F.col("submissions"))


def solution_score_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per points-scored solution: spread of completed submissions' percentage scores."""
    subs = current_completed(spark, base, "observation_submissions", "solutionId",
                             "pointsBasedPercentageScore", "pointsBasedMaxScore")
    sol = read_table(spark, base, "solutions").where(F.col("scoringSystem") == "pointsBasedScoring") \
        .select(F.col("_id").alias("solution_id"))
    rows = subs.join(sol, subs["solutionId"] == sol["solution_id"], "inner")
    pct = F.col("pointsBasedPercentageScore")
    return rows.groupBy("solution_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.count(pct).alias("scored"),
        F.avg(pct).alias("mean_percentage"), F.min(pct).alias("min_percentage"),
        F.max(pct).alias("max_percentage"),
        F.avg(F.when(pct.isNotNull(), F.col("pointsBasedMaxScore"))).alias("mean_max_score"))


def daily_completed_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, kind and program: completed submissions and distinct creators."""
    subs = current_completed_submissions(spark, base, "programId", "createdBy")
    return subs.groupBy(F.to_date("completedDate").alias("day"), "kind",
                        F.col("programId").alias("program_id")).agg(
        F.count(F.lit(1)).alias("completed"), F.countDistinct("createdBy").alias("creators"))


def rolling_7day_completions(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Per solution and completion day: completions that day and over the trailing window.

    Counts are summed from per-day totals with a range window over days. Distinct
    schools cannot be summed, so each distinct (solution, day, school) is spread to
    the ``days`` days whose window covers it and counted there.
    """
    subs = current_completed(spark, base, "observation_submissions", "solutionId", "entityId") \
        .select(F.col("solutionId").alias("solution_id"), F.to_date("completedDate").alias("day"), "entityId")
    # One aggregation feeds both counts: completions per (solution, day, school).
    triples = subs.groupBy("solution_id", "day", "entityId").agg(F.count(F.lit(1)).alias("_n"))
    daily = triples.groupBy("solution_id", "day").agg(F.sum("_n").cast("bigint").alias("completed_day"))
    w = (Window.partitionBy("solution_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    daily = daily.withColumn("completed_7d", F.sum("completed_day").over(w).cast("bigint"))
    spread = triples.where(F.col("entityId").isNotNull()).select(
        "solution_id", "entityId", F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1)))
        .alias("covered"))
    schools = spread.groupBy(F.col("solution_id").alias("_s"), F.col("covered")).agg(
        F.countDistinct("entityId").alias("schools_7d"))
    out = daily.join(schools, daily["solution_id"].eqNullSafe(schools["_s"])
                     & (daily["day"] == schools["covered"]), "left")
    return out.select("solution_id", "day", "completed_day", "completed_7d",
                      F.coalesce(F.col("schools_7d"), F.lit(0)).cast("bigint").alias("schools_7d"))


def top_schools_by_observations(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Per district, the ``top`` schools by completed observations (a top-k report)."""
    subs = current_completed(spark, base, "observation_submissions", "entityId")
    ents = read_table(spark, base, "entities")
    districts = district_of_entity(ents).where(F.col("district_id").isNotNull())
    per_school = subs.join(districts, subs["entityId"] == districts["entity_id"], "inner") \
        .groupBy("district_id", "entityId").agg(F.count(F.lit(1)).alias("completed"))
    w = Window.partitionBy("district_id").orderBy(F.col("completed").desc(), F.col("entityId").asc())
    ranked = per_school.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    names = ents.select(F.col("_id").alias("_e"), F.col("metaInformation.name").alias("school_name"))
    out = ranked.join(names, ranked["entityId"] == names["_e"], "left")
    return out.select("district_id", "rank", F.col("entityId").alias("school_id"), "school_name", "completed")


def completion_hours(spark: SparkSession, base: str) -> DataFrame:
    """(kind, solution_id, hours) of current completed submissions with a creation time."""
    subs = current_completed_submissions(spark, base, "solutionId", "createdAt").where(F.col("createdAt").isNotNull())
    return subs.select("kind", F.col("solutionId").alias("solution_id"),
                       ((F.unix_micros("completedDate") - F.unix_micros("createdAt")) / _HOUR_MICROS)
                       .alias("hours"))


def submission_time_to_complete(spark: SparkSession, base: str) -> DataFrame:
    """Per kind and solution: exact creation-to-completion statistics in hours."""
    rows = completion_hours(spark, base)
    keys = ["kind", "solution_id"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("submissions"), F.avg("hours").alias("mean_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"),
        F.count(F.when(F.col("hours") > 720, True)).alias("over_30_days"))
    targets = stats.select(*keys, F.ceil(F.col("submissions") / 2).alias("k"))
    median = value_at_rank(rows, targets, keys, "hours", "k", bin_width=24.0) \
        .withColumnRenamed("hours", "median_hours")
    out = stats.join(median.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "median_hours"),
                     [stats[k].eqNullSafe(F.col(f"_m_{k}")) for k in keys], "left")
    return out.select(*keys, "submissions", "mean_hours", "min_hours", "max_hours", "median_hours",
                      "over_30_days")


def submission_backlog_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Submissions that lay open at the end of each month, per program, and for how long.

    Each version counts from its own month up to the one before the next version. Versions with
    the same span are counted together before the span is spread over its months.
    """
    read = ["_id", "updatedAt", "createdAt", "completedDate", "programId"]
    versions = read_table(spark, base, "observation_submissions").select(F.lit("observation").alias("kind"), *read).unionByName(
        read_table(spark, base, "survey_submissions").select(F.lit("survey").alias("kind"), *read)).dropDuplicates(["kind", "_id", "updatedAt"])
    last_month = versions.agg(F.trunc(F.max("updatedAt").cast("date"), "month").alias("m"))
    following = F.lead("updatedAt").over(Window.partitionBy("kind", "_id").orderBy("updatedAt"))
    spans = versions.withColumn("following", following).where("completedDate is null").select(
        "kind", F.col("programId").alias("program_id"), "createdAt", F.trunc("updatedAt", "month").alias("start"),
        F.coalesce(F.add_months(F.trunc("following", "month"), -1), last_month.scalar()).alias("end")).where("start <= end")
    # Days from creation to the end of the first month; later months add their own days.
    days = (F.unix_micros(F.add_months("start", 1).cast("timestamp")) - F.unix_micros("createdAt")) / _DAY_MICROS
    spans = spans.groupBy("kind", "program_id", "start", "end").agg(
        F.count("*").alias("n"), F.count("createdAt").alias("dated"), F.sum(days).alias("days"), F.min("createdAt").alias("oldest"))
    months = spans.select("*", F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"))
    since = F.col("dated") * F.datediff(F.add_months("month", 1), F.add_months("start", 1))
    return months.groupBy("month", "kind", "program_id").agg(
        F.sum("n").alias("open_submissions"), (F.sum(F.col("days") + since) / F.expr("nullif(sum(dated), 0)")).alias("mean_days_open"),
        F.min("oldest").alias("oldest_created_at"))


# Equivalent SQL (DuckDB, over the landed tables as views) stating what the jobs
# above return; the tests compare each job with its statement.

SCHOOL_OBSERVATION_HISTORY_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), done AS (SELECT * FROM cur WHERE completedDate IS NOT NULL)
SELECT entityId AS entity_id, solutionId AS solution_id, _id AS submission_id,
       completedDate AS completed_at,
       CAST(row_number() OVER w AS INTEGER) AS visit,
       CAST((epoch_us(completedDate) - epoch_us(lag(completedDate) OVER w)) // 86400000000 AS INTEGER)
         AS days_since_previous
FROM done
WINDOW w AS (PARTITION BY entityId, solutionId ORDER BY completedDate, _id)
"""

PROGRAM_SUBMISSION_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
)
SELECT c.programId AS program_id, p.name AS program_name, c.solutionId AS solution_id,
       s.name AS solution_name, count(*) AS submissions, count(c.completedDate) AS completed,
       count(c.completedDate) / count(*) AS completion_rate,
       count(DISTINCT c.createdBy) AS creators, count(DISTINCT c.entityId) AS entities
FROM cur c LEFT JOIN programs p ON p._id = c.programId LEFT JOIN solutions s ON s._id = c.solutionId
GROUP BY c.programId, p.name, c.solutionId, s.name
"""

SOLUTION_COMPLETION_FUNNEL_SQL = """
WITH cur AS (
  SELECT 'observation' AS kind, solutionId, status FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
  UNION ALL
  SELECT 'survey' AS kind, solutionId, status FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), g AS (
  SELECT kind, solutionId AS solution_id, status, count(*) AS submissions FROM cur GROUP BY ALL
)
SELECT kind, solution_id, status, submissions,
       submissions / sum(submissions) OVER (PARTITION BY kind, solution_id) AS share
FROM g
"""

ENTITY_COVERAGE_BY_DISTRICT_SQL = """
WITH schools AS (
  SELECT _id AS entity_id,
         list_filter(relatedEntities, lambda r: r.entityType = 'district')[-1]._id AS district_id
  FROM entities WHERE entityType = 'school'
), sd AS (SELECT * FROM schools WHERE district_id IS NOT NULL),
per AS (SELECT district_id, count(*) AS schools FROM sd GROUP BY district_id),
cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), done AS (SELECT * FROM cur WHERE completedDate IS NOT NULL),
seen AS (
  SELECT sd.district_id, d.solutionId AS solution_id, count(DISTINCT d.entityId) AS observed_schools
  FROM done d JOIN sd ON d.entityId = sd.entity_id GROUP BY sd.district_id, d.solutionId
)
SELECT seen.district_id, solution_id, schools, observed_schools, observed_schools / schools AS coverage
FROM seen JOIN per ON per.district_id = seen.district_id
"""

ECM_NOT_APPLICABLE_RATE_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), done AS (SELECT * FROM cur WHERE completedDate IS NOT NULL),
e AS (SELECT _id, solutionId AS solution_id, unnest(evidencesStatus) AS e FROM done)
SELECT solution_id, e.name AS method, count(DISTINCT _id) AS submissions,
       count(DISTINCT CASE WHEN e.notApplicable THEN _id END) AS marked_na,
       count(DISTINCT CASE WHEN e.notApplicable THEN _id END) / count(DISTINCT _id) AS na_rate
FROM e WHERE e.name IS NOT NULL GROUP BY solution_id, e.name
"""

SOLUTION_SCORE_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), done AS (SELECT * FROM cur WHERE completedDate IS NOT NULL)
SELECT s._id AS solution_id, count(*) AS submissions, count(d.pointsBasedPercentageScore) AS scored,
       avg(d.pointsBasedPercentageScore) AS mean_percentage,
       min(d.pointsBasedPercentageScore) AS min_percentage,
       max(d.pointsBasedPercentageScore) AS max_percentage,
       avg(CASE WHEN d.pointsBasedPercentageScore IS NOT NULL THEN d.pointsBasedMaxScore END) AS mean_max_score
FROM done d JOIN solutions s ON s._id = d.solutionId AND s.scoringSystem = 'pointsBasedScoring'
GROUP BY s._id
"""

DAILY_COMPLETED_SUBMISSIONS_SQL = """
WITH cur AS (
  SELECT 'observation' AS kind, programId, createdBy, completedDate FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
  UNION ALL
  SELECT 'survey' AS kind, programId, createdBy, completedDate FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
)
SELECT CAST(timezone('UTC', completedDate) AS DATE) AS day, kind, programId AS program_id,
       count(*) AS completed, count(DISTINCT createdBy) AS creators
FROM cur WHERE completedDate IS NOT NULL GROUP BY ALL
"""

ROLLING_7DAY_COMPLETIONS_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), d AS (
  SELECT solutionId AS solution_id, CAST(timezone('UTC', completedDate) AS DATE) AS day, entityId
  FROM cur WHERE completedDate IS NOT NULL
), days AS (SELECT solution_id, day, count(*) AS completed_day FROM d GROUP BY ALL)
SELECT a.solution_id, a.day, a.completed_day,
       (SELECT count(*) FROM d WHERE d.solution_id IS NOT DISTINCT FROM a.solution_id
          AND d.day BETWEEN a.day - 6 AND a.day) AS completed_7d,
       (SELECT count(DISTINCT d.entityId) FROM d WHERE d.solution_id IS NOT DISTINCT FROM a.solution_id
          AND d.day BETWEEN a.day - 6 AND a.day) AS schools_7d
FROM days a
"""

TOP_SCHOOLS_BY_OBSERVATIONS_SQL = """
WITH dist AS (
  SELECT _id AS eid, metaInformation.name AS school_name,
         list_filter(relatedEntities, lambda r: r.entityType = 'district')[-1]._id AS district_id
  FROM entities
), cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), c AS (
  SELECT dist.district_id, d.entityId, count(*) AS completed
  FROM cur d JOIN dist ON d.entityId = dist.eid
  WHERE d.completedDate IS NOT NULL AND dist.district_id IS NOT NULL
  GROUP BY dist.district_id, d.entityId
), r AS (
  SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY completed DESC, entityId) AS rk FROM c
)
SELECT r.district_id, CAST(rk AS INTEGER) AS rank, r.entityId AS school_id, dist.school_name, completed
FROM r LEFT JOIN dist ON dist.eid = r.entityId WHERE rk <= 10
"""

SUBMISSION_TIME_TO_COMPLETE_SQL = """
WITH cur AS (
  SELECT 'observation' AS kind, solutionId, createdAt, completedDate FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
  UNION ALL
  SELECT 'survey' AS kind, solutionId, createdAt, completedDate FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), h AS (
  SELECT kind, solutionId AS solution_id,
         (epoch_us(completedDate) - epoch_us(createdAt)) / 3600000000.0 AS hours
  FROM cur WHERE completedDate IS NOT NULL AND createdAt IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY kind, solution_id ORDER BY hours) AS pos,
         count(*) OVER (PARTITION BY kind, solution_id) AS n
  FROM h
)
SELECT kind, solution_id, count(*) AS submissions, avg(hours) AS mean_hours, min(hours) AS min_hours,
       max(hours) AS max_hours, max(CASE WHEN pos = CAST(ceil(n / 2) AS BIGINT) THEN hours END) AS median_hours,
       count(*) FILTER (WHERE hours > 720) AS over_30_days
FROM r GROUP BY kind, solution_id
"""

SUBMISSION_BACKLOG_BY_MONTH_SQL = """
WITH v AS (
  SELECT DISTINCT ON (kind, _id, updatedAt) * FROM (
    SELECT 'observation' AS kind, _id, updatedAt, createdAt, completedDate, programId FROM observation_submissions
    UNION ALL SELECT 'survey', _id, updatedAt, createdAt, completedDate, programId FROM survey_submissions)
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(timezone('UTC', updatedAt))), date_trunc('month', max(timezone('UTC', updatedAt))),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM v
), ends AS (SELECT month, timezone('UTC', CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS month_end FROM months
), held AS (
  SELECT month, month_end, v.* FROM ends JOIN v ON v.updatedAt < month_end
  QUALIFY row_number() OVER (PARTITION BY month, kind, _id ORDER BY updatedAt DESC) = 1
)
SELECT month, kind, programId AS program_id, count(*) AS open_submissions,
       avg((epoch_us(month_end) - epoch_us(createdAt)) / 86400000000) AS mean_days_open, min(createdAt) AS oldest_created_at
FROM held WHERE completedDate IS NULL GROUP BY ALL
"""
