"""Data quality of the landed tables: users, versions, references and status history.

These jobs explain why fact rows go missing (unknown users, dangling ids,
superseded versions) and measure the dirt the fact jobs absorb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldfacts.sources.tables import current, profiles, read_table

# Document tables and the column naming the creating user.
CREATOR_COLUMNS = [("observation_submissions", "createdBy"), ("survey_submissions", "createdBy"),
                   ("projects", "userId")]

# Profile keys the fact jobs need to place a user, in report order.
PLACE_KEYS = ["school", "schoolname", "state", "district", "block", "cluster"]


def _creators(spark: SparkSession, base: str, latest: bool, *extra: str) -> DataFrame:
    """(source, user_id, _id, extra...) over the three document tables."""
    parts = []
    for name, col in CREATOR_COLUMNS:
        df = current(spark, base, name, col, *extra) if latest else read_table(spark, base, name)
        parts.append(df.select(F.lit(name).alias("source"), F.col(col).alias("user_id"), "_id", *extra))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Profiled users who created at least one submission or project, with where they occur."""
    creators = _creators(spark, base, latest=False).where(F.col("user_id").isNotNull())
    seen = creators.groupBy("user_id").agg(
        *[F.max(F.col("source") == name).alias(flag) for name, flag in
          [("observation_submissions", "in_observations"), ("survey_submissions", "in_surveys"),
           ("projects", "in_projects")]])
    users = profiles(spark, base).select("user_id")
    return users.join(seen, "user_id", "inner").select(
        "user_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                     for c in ["in_observations", "in_surveys", "in_projects"]])


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: current submissions, completions and projects with first and last activity."""
    parts = []
    for name, col in CREATOR_COLUMNS:
        extra = ["completedDate"] if name != "projects" else []
        df = current(spark, base, name, col, "createdAt", *extra)
        parts.append(df.select(
            F.lit(name).alias("source"), F.col(col).alias("user_id"), "createdAt", "updatedAt",
            (F.col("completedDate").isNotNull() if extra else F.lit(False)).alias("done")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("user_id").isNotNull())

    def n(source, done=False):
        cond = F.col("source") == source
        if done:
            cond = cond & F.col("done")
        return F.count(F.when(cond, True))
    agg = rows.groupBy("user_id").agg(
        n("observation_submissions").alias("observations"),
        n("observation_submissions", True).alias("observations_completed"),
        n("survey_submissions").alias("surveys"),
        n("survey_submissions", True).alias("surveys_completed"),
        n("projects").alias("projects"),
        F.min("createdAt").alias("first_activity"), F.max("updatedAt").alias("last_activity"))
    users = profiles(spark, base).select(F.col("user_id").alias("_p"))
    out = agg.join(users, agg["user_id"] == users["_p"], "left")
    return out.select(*agg.columns, F.col("_p").isNotNull().alias("has_profile"))


def user_profile_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Active users whose profile is missing, empty or lacks place keys."""
    creators = _creators(spark, base, latest=False).where(F.col("user_id").isNotNull())
    docs = creators.groupBy("user_id").agg(
        F.countDistinct("_id").alias("documents"))
    prof = read_table(spark, base, "user_profiles").select(F.col("user_id").alias("_u"), "profile")
    out = docs.join(prof, docs["user_id"] == prof["_u"], "left")
    missing = F.filter(F.array(*[F.lit(k) for k in PLACE_KEYS]),
                       lambda k: F.coalesce(F.col("profile")[k], F.lit("")) == "")
    state = (F.when(F.col("_u").isNull(), F.lit("missing"))
              .when(F.size("profile") == 0, F.lit("empty"))
              .when(F.size(missing) > 0, F.lit("incomplete"))
              .otherwise(F.lit("complete")))
    return out.select("user_id", "documents", state.alias("profile_state"),
                      F.when(state.isin("missing", "empty"), F.array().cast("array<string>"))
                       .otherwise(missing).alias("missing_keys"))


# Reference checks: (source table, reference column, lookup table).
REFERENCE_CHECKS = [
    ("observation_submissions", "solutionId", "solutions"),
    ("observation_submissions", "programId", "programs"),
    ("observation_submissions", "entityId", "entities"),
    ("observation_submissions", "createdBy", "user_profiles"),
    ("survey_submissions", "solutionId", "solutions"),
    ("survey_submissions", "programId", "programs"),
    ("survey_submissions", "createdBy", "user_profiles"),
    ("projects", "userId", "user_profiles"),
    ("projects", "programId", "programs"),
]


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Per source table and reference column: current documents, null and dangling references.

    Each source is read once: its reference columns are unpivoted into
    (reference, lookup, value) rows and counted per value, so a value that many
    documents share, such as a bulk account, is shuffled and checked once. One left
    join against all lookup keys, tagged by lookup table, checks the values.
    """
    lookups = (read_table(spark, base, "solutions").select(F.lit("solutions").alias("_lk"), F.col("_id").alias("_key"))
               .unionByName(read_table(spark, base, "programs").select(F.lit("programs").alias("_lk"),
                                                                       F.col("_id").alias("_key")))
               .unionByName(read_table(spark, base, "entities").select(F.lit("entities").alias("_lk"),
                                                                       F.col("_id").alias("_key")))
               .unionByName(profiles(spark, base).select(F.lit("user_profiles").alias("_lk"),
                                                         F.col("user_id").alias("_key")))
               .distinct().withColumn("_hit", F.lit(True)))
    parts = []
    for source in dict.fromkeys(s for s, _, _ in REFERENCE_CHECKS):
        checks = [(c, lk) for s, c, lk in REFERENCE_CHECKS if s == source]
        docs = current(spark, base, source, *[c for c, _ in checks])
        parts.append(docs.select(F.lit(source).alias("source"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("reference"), F.lit(lk).alias("lookup"), F.col(c).alias("value"))
            for c, lk in checks])).alias("p")).select("source", "p.*"))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    pairs = pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("n"))
    j = pairs.join(lookups, (pairs["lookup"] == lookups["_lk"]) & (pairs["value"] == lookups["_key"]), "left")
    counts = j.groupBy("source", "reference").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_refs"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("_hit").isNull(), F.col("n")).otherwise(0)).alias("orphans"))
    # An empty source table still gets its rows, with zeros.
    checked = spark.createDataFrame([(s, c) for s, c, _ in REFERENCE_CHECKS], "source string, reference string")
    return checked.join(counts, ["source", "reference"], "left").na.fill(0)


def duplicate_submission_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per document table: rows, repeated deliveries, versions, documents, superseded versions."""
    parts = []
    for name in ["observation_submissions", "survey_submissions", "projects"]:
        df = read_table(spark, base, name).select("_id", "updatedAt")
        per_version = df.groupBy("_id", "updatedAt").agg(F.count(F.lit(1)).alias("n"))
        per_doc = per_version.groupBy("_id").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("r"))
        parts.append(per_doc.agg(
            F.sum("r").cast("bigint").alias("rows"), F.sum("v").cast("bigint").alias("versions"),
            F.count(F.lit(1)).alias("documents"), F.max("v").cast("bigint").alias("max_versions"))
            .withColumn("table_name", F.lit(name)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                      (F.coalesce("rows", F.lit(0)) - F.coalesce("versions", F.lit(0))).cast("bigint")
                      .alias("repeated_rows"),
                      F.coalesce("versions", F.lit(0).cast("bigint")).alias("versions"), "documents",
                      (F.coalesce("versions", F.lit(0)) - F.col("documents")).cast("bigint").alias("superseded"),
                      "max_versions")


def submission_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Each submission's versions in time order with the previous status and the gap.

    The window is per submission id, so a task holds one document's handful of
    versions, never a large group.
    """
    parts = []
    for name, kind in [("observation_submissions", "observation"), ("survey_submissions", "survey")]:
        df = read_table(spark, base, name).select("_id", "updatedAt", "status")
        # Copies share (_id, updatedAt); keep one.
        df = df.groupBy("_id", "updatedAt").agg(F.first("status").alias("status"))
        parts.append(df.withColumn("kind", F.lit(kind)))
    rows = parts[0].unionByName(parts[1])
    w = Window.partitionBy("kind", "_id").orderBy("updatedAt")
    prev_ts = F.lag("updatedAt").over(w)
    return rows.select(
        "kind", F.col("_id").alias("submission_id"), F.row_number().over(w).cast("int").alias("version"),
        "status", F.col("updatedAt").alias("updated_at"),
        F.lag("status").over(w).alias("previous_status"),
        F.when(prev_ts.isNotNull(), ((F.unix_micros(F.col("updatedAt")) - F.unix_micros(prev_ts)) / 1000000)
               .cast("bigint")).alias("seconds_since_previous"),
        (F.lead("updatedAt").over(w).isNull()).alias("is_current"))


# Equivalent SQL (DuckDB, over the landed tables as views) stating what the jobs
# above return; the tests compare each job with its statement.

ACTIVE_USERS_SQL = """
WITH c AS (
  SELECT createdBy AS user_id, 'o' AS src FROM observation_submissions
  UNION ALL SELECT createdBy, 's' FROM survey_submissions
  UNION ALL SELECT userId, 'p' FROM projects
)
SELECT u.user_id, bool_or(c.src = 'o') AS in_observations, bool_or(c.src = 's') AS in_surveys,
       bool_or(c.src = 'p') AS in_projects
FROM user_profiles u JOIN c ON c.user_id = u.user_id
WHERE cardinality(u.profile) > 0
GROUP BY u.user_id
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH o AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), s AS (
  SELECT * FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), p AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), rows AS (
  SELECT createdBy AS user_id, 'o' AS src, completedDate IS NOT NULL AS done, createdAt, updatedAt FROM o
  UNION ALL SELECT createdBy, 's', completedDate IS NOT NULL, createdAt, updatedAt FROM s
  UNION ALL SELECT userId, 'p', false, createdAt, updatedAt FROM p
)
SELECT r.user_id,
       count(*) FILTER (WHERE src = 'o') AS observations,
       count(*) FILTER (WHERE src = 'o' AND done) AS observations_completed,
       count(*) FILTER (WHERE src = 's') AS surveys,
       count(*) FILTER (WHERE src = 's' AND done) AS surveys_completed,
       count(*) FILTER (WHERE src = 'p') AS projects,
       min(createdAt) AS first_activity, max(updatedAt) AS last_activity,
       bool_or(u.user_id IS NOT NULL) AS has_profile
FROM rows r LEFT JOIN (SELECT user_id FROM user_profiles WHERE cardinality(profile) > 0) u
  ON u.user_id = r.user_id
WHERE r.user_id IS NOT NULL
GROUP BY r.user_id
"""

USER_PROFILE_GAPS_SQL = """
WITH c AS (
  SELECT createdBy AS user_id, _id FROM observation_submissions
  UNION ALL SELECT createdBy, _id FROM survey_submissions
  UNION ALL SELECT userId, _id FROM projects
), d AS (SELECT user_id, count(DISTINCT _id) AS documents FROM c WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (
  SELECT d.*, u.user_id IS NOT NULL AS found, u.profile,
         list_filter(['school', 'schoolname', 'state', 'district', 'block', 'cluster'],
                     lambda k: coalesce(u.profile[k], '') = '') AS gaps
  FROM d LEFT JOIN user_profiles u ON u.user_id = d.user_id
)
SELECT user_id, documents,
       CASE WHEN NOT found THEN 'missing' WHEN cardinality(profile) = 0 THEN 'empty'
            WHEN len(gaps) > 0 THEN 'incomplete' ELSE 'complete' END AS profile_state,
       CASE WHEN NOT found OR cardinality(profile) = 0 THEN []::VARCHAR[] ELSE gaps END AS missing_keys
FROM j
"""

ORPHAN_REFERENCES_SQL = """
WITH o AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), s AS (
  SELECT * FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), p AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), users AS (SELECT user_id AS k FROM user_profiles WHERE cardinality(profile) > 0),
refs AS (
  SELECT 'observation_submissions' AS source, 'solutionId' AS reference, solutionId AS v,
         solutionId IN (SELECT _id FROM solutions) AS hit FROM o
  UNION ALL SELECT 'observation_submissions', 'programId', programId, programId IN (SELECT _id FROM programs) FROM o
  UNION ALL SELECT 'observation_submissions', 'entityId', entityId, entityId IN (SELECT _id FROM entities) FROM o
  UNION ALL SELECT 'observation_submissions', 'createdBy', createdBy, createdBy IN (SELECT k FROM users) FROM o
  UNION ALL SELECT 'survey_submissions', 'solutionId', solutionId, solutionId IN (SELECT _id FROM solutions) FROM s
  UNION ALL SELECT 'survey_submissions', 'programId', programId, programId IN (SELECT _id FROM programs) FROM s
  UNION ALL SELECT 'survey_submissions', 'createdBy', createdBy, createdBy IN (SELECT k FROM users) FROM s
  UNION ALL SELECT 'projects', 'userId', userId, userId IN (SELECT k FROM users) FROM p
  UNION ALL SELECT 'projects', 'programId', programId, programId IN (SELECT _id FROM programs) FROM p
)
SELECT source, reference, count(*) AS documents, count(*) FILTER (WHERE v IS NULL) AS null_refs,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS orphans
FROM refs GROUP BY source, reference
"""

DUPLICATE_SUBMISSION_ROWS_SQL = """
WITH t AS (
  SELECT 'observation_submissions' AS table_name, _id, updatedAt FROM observation_submissions
  UNION ALL SELECT 'survey_submissions', _id, updatedAt FROM survey_submissions
  UNION ALL SELECT 'projects', _id, updatedAt FROM projects
), v AS (SELECT table_name, _id, count(DISTINCT updatedAt) AS versions FROM t GROUP BY table_name, _id),
r AS (SELECT table_name, count(*) AS rows FROM t GROUP BY table_name)
SELECT r.table_name, r.rows, r.rows - sum(v.versions) AS repeated_rows, sum(v.versions) AS versions,
       count(*) AS documents, sum(v.versions) - count(*) AS superseded, max(v.versions) AS max_versions
FROM r JOIN v ON v.table_name = r.table_name GROUP BY r.table_name, r.rows
"""

SUBMISSION_STATUS_HISTORY_SQL = """
WITH t AS (
  SELECT DISTINCT 'observation' AS kind, _id, updatedAt, status FROM observation_submissions
  UNION ALL SELECT DISTINCT 'survey', _id, updatedAt, status FROM survey_submissions
)
SELECT kind, _id AS submission_id, CAST(row_number() OVER w AS INTEGER) AS version, status,
       updatedAt AS updated_at, lag(status) OVER w AS previous_status,
       (epoch_us(updatedAt) - epoch_us(lag(updatedAt) OVER w)) // 1000000 AS seconds_since_previous,
       lead(updatedAt) OVER w IS NULL AS is_current
FROM t WINDOW w AS (PARTITION BY kind, _id ORDER BY updatedAt)
"""
