"""Observation status: every current submission, in any status, with its creator's
role and place rows, routed by the app that produced it.

Submissions from the survey app take role-place rows from the exported user
index (role × entity × the entity's telemetry place maps); submissions from the
integrated app take one row from the user's profile; other apps are dropped.
All joins are key joins; catalogs (solutions, programs, roles) are fixed and
broadcast by size, while users and entities grow and are shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfacts.functions.formats import (INTEGRATED_APP, SURVEY_APP, app_name, flag_text, iso_seconds,
                                          solution_type, unpadded_day_label)
from fieldfacts.operators.places import TELEMETRY_KEYS, telemetry_rows, user_role_entities
from fieldfacts.plans.catalog import USER_PROFILE_COLUMNS_SQL, profile_columns
from fieldfacts.plans.projects import PARENT_CHANNEL, project_fact_table, publish_project_facts
from fieldfacts.session import shared_dir
from fieldfacts.sources.sinks import replace_table, write_json_snapshot
from fieldfacts.sources.tables import current, profiles, read_table, user_index

STATUS_COLUMNS = ["submission_id", "status", "user_id", "app_name", "solution_name", "program_name",
                  "completedDate", "ecm_marked_na", "role_title", "district_name", "school_name"]
STATUS_TABLE_COLUMNS = [
    "submission_id", "status", "completedDate", "user_id", "entity_id", "entity_externalId", "entity_type",
    "entity_name", "solution_id", "solution_externalId", "solution_name", "solution_type", "program_id",
    "program_externalId", "program_name", "app_name", "private_program", "ecm_marked_na", "channel",
    "parent_channel", "organisation_name", "role_title", "state_name", "district_name", "block_name",
    "cluster_name", "school_id", "school_name", "school_externalId",
]


def not_applicable_methods(statuses):
    """Names of evidence methods marked not applicable, each followed by ';'.

    '' when none is marked; NULL when the list or a marked name is NULL.
    """
    return F.aggregate(statuses, F.lit(""), lambda acc, e: F.when(
        F.coalesce(e.getField("notApplicable"), F.lit(False)),
        F.concat(acc, e.getField("name"), F.lit(";"))).otherwise(acc))


def app_branch(app):
    return (F.when(app == SURVEY_APP, F.lit("survey"))
             .when(app == INTEGRATED_APP, F.lit("integrated"))
             .otherwise(F.lit("dropped")))


def submission_app_routing(spark: SparkSession, base: str) -> DataFrame:
    """The app branch each current observation submission is routed to, or 'dropped'."""
    subs = current(spark, base, "observation_submissions", "appInformation")
    app = app_name(F.col("appInformation"))
    return subs.select(F.col("_id").alias("submission_id"), app.alias("app_name"),
                       app_branch(app).alias("branch"))


def role_telemetry_places(user_idx: DataFrame, roles: DataFrame, entities: DataFrame,
                          places: list[str]) -> DataFrame:
    """Distinct (user, role title, ``places``) over a user's known roles × entities × telemetry maps."""
    ure = user_role_entities(user_idx)
    r = roles.select(F.col("_id").alias("_rid"), F.col("title").alias("role_title"))
    tele = telemetry_rows(entities.select("_id", "telemetry_entities")).select(
        F.col("entity_id").alias("_eid"), *places)
    rows = ure.join(r, ure["role_id"] == r["_rid"], "inner") \
              .join(tele, F.col("entity_id") == F.col("_eid"), "inner")
    return rows.select(F.col("user_id").alias("_uid"), "role_title", *places).distinct()


def observation_status_rows(subs: DataFrame, solutions: DataFrame, programs: DataFrame,
                            user_profiles: DataFrame, user_idx: DataFrame, roles: DataFrame,
                            entities: DataFrame, columns: list[str],
                            parent_channel: str = PARENT_CHANNEL) -> DataFrame:
    """Distinct status rows of the given current submissions, limited to ``columns``.

    ``columns`` also sets the grain: a submission has one row per distinct role and
    place columns among them. Columns left out are never read.
    """
    places = [c for c in TELEMETRY_KEYS if c in columns]
    sol = solutions.where(F.col("type") == "observation").select(
        F.col("_id").alias("_sid"), F.col("name").alias("solution_name"))
    prog = programs.select(F.col("_id").alias("_pid"), F.col("name").alias("program_name"))
    users = profile_columns(user_profiles)
    users = users.select(*[F.col(c).alias(f"_p_{c}") for c in users.columns])
    app = app_name(F.col("appInformation"))
    # Apps without a branch are dropped before any join.
    s = (subs.withColumn("app_name", app).where(app.isin(SURVEY_APP, INTEGRATED_APP))
             .join(sol, F.col("solutionId") == F.col("_sid"), "inner")
             .join(prog, F.col("programId") == F.col("_pid"), "inner")
             .join(users, F.col("createdBy") == F.col("_p_user_id"), "inner"))
    # One pass for both branches: survey-app submissions pick up their creator's
    # role-place rows (or one empty row), integrated-app submissions match none
    # and take the profile's values.
    roles_of = role_telemetry_places(user_idx, roles, entities, places)
    j = s.join(roles_of, (F.col("createdBy") == F.col("_uid")) & (F.col("app_name") == SURVEY_APP), "left")
    integrated = F.col("app_name") == INTEGRATED_APP
    values = {
        "submission_id": F.col("_id"), "user_id": F.col("createdBy"),
        "completedDate": iso_seconds(F.col("updatedAt")),
        "entity_id": F.col("entityId"), "entity_externalId": F.col("entityExternalId"),
        "entity_type": F.col("entityType"), "entity_name": F.col("entityInformation.name"),
        "solution_id": F.col("solutionId"), "solution_externalId": F.col("solutionExternalId"),
        "solution_type": solution_type(), "program_id": F.col("programId"),
        "program_externalId": F.col("programExternalId"),
        "private_program": flag_text(F.col("isAPrivateProgram")),
        "ecm_marked_na": not_applicable_methods(F.col("evidencesStatus")),
        "channel": F.col("_p_channel"), "parent_channel": F.lit(parent_channel),
        "organisation_name": F.when(integrated, F.col("_p_organisation_name")),
        **{c: F.when(integrated, F.col(f"_p_{c}")).otherwise(F.col(c)) for c in ["role_title", *places]},
    }
    return j.select(*[values.get(c, F.col(c)).alias(c) for c in columns]).distinct()


_STATUS_READ = ["status", "createdBy", "appInformation", "solutionId", "solutionExternalId", "programId",
                "programExternalId", "entityId", "entityExternalId", "entityType", "entityInformation",
                "isAPrivateProgram", "isRubricDriven", "criteriaLevelReport", "evidencesStatus"]


def _status_rows(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    return observation_status_rows(
        current(spark, base, "observation_submissions", *_STATUS_READ),
        read_table(spark, base, "solutions"), read_table(spark, base, "programs"),
        profiles(spark, base), user_index(spark, base, read_table(spark, base, "observation_submissions")), read_table(spark, base, "roles"),
        read_table(spark, base, "entities"), columns)


def observation_status(spark: SparkSession, base: str) -> DataFrame:
    """The status table: each current observation submission × its creator's role-place rows."""
    return _status_rows(spark, base, STATUS_COLUMNS)


def observation_status_table(spark: SparkSession, base: str) -> DataFrame:
    """The wide status table: also solution, program, entity, organisation and every place column."""
    return _status_rows(spark, base, STATUS_TABLE_COLUMNS)


def publish_by_day(rows: DataFrame, updated: str, table_dir: str) -> DataFrame:
    """Replace the table at ``table_dir`` with ``rows``, one folder per UTC day of the ISO text ``updated``.

    Rows of a day are gathered before the write, so a day has few files; a day too
    large for one task is split over several.
    """
    dated = rows.withColumn("day", F.to_date(F.substring_index(updated, "T", 1)))
    return replace_table(dated.hint("rebalance", F.col("day")), table_dir, ["day"])


def observation_status_table_published(spark: SparkSession, base: str) -> DataFrame:
    """Publish the wide status table by day, with a JSON-lines snapshot; return the published rows."""
    root = f"{shared_dir(spark)}/published"
    published = publish_by_day(observation_status_table(spark, base), "completedDate",
                               f"{root}/observation_status_table").drop("day")
    write_json_snapshot(published, f"{root}/snapshots/observation_status_table")
    return published


def run_wide_refresh(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Publish the wide project and status tables by day, each replaced whole.

    Returns the number of distinct documents published per table and day.
    """
    out_root = out_root.rstrip("/")
    tables = [("projects", "project_id", "project_updated_date", project_fact_table(spark, base)),
              ("observation_status", "submission_id", "completedDate", observation_status_table(spark, base))]
    held = [publish_by_day(rows, updated, f"{out_root}/{name}")
            .select(F.lit(name).alias("published_table"), "day", F.col(key).alias("_document"))
            for name, key, updated, rows in tables]
    return held[0].unionByName(held[1]).groupBy("published_table", "day").agg(
        F.count_distinct("_document").alias("documents"))


def wide_fact_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the wide refresh into the published folder under the session's shared folder."""
    return run_wide_refresh(spark, base, f"{shared_dir(spark)}/published/by_day")


def publish_observation_status(spark: SparkSession, base: str, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Rebuild the status table, replace the published table and write a JSON-lines snapshot."""
    published = replace_table(observation_status(spark, base), table_dir)
    write_json_snapshot(published, snapshot_dir)
    return published


def observation_status_published(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild and publish the status table under the shared folder; return the published rows."""
    root = f"{shared_dir(spark)}/published"
    return publish_observation_status(spark, base, f"{root}/observation_status",
                                      f"{root}/snapshots/observation_status")


def time_bounds(df: DataFrame, time_col: str = "updatedAt") -> DataFrame:
    """Earliest and latest time and the ``<min date>_<max date>`` label naming the interval."""
    b = df.agg(F.min(time_col).alias("min_time"), F.max(time_col).alias("max_time"))
    return b.select("min_time", "max_time", F.concat_ws(
        "_", unpadded_day_label(F.col("min_time")), unpadded_day_label(F.col("max_time"))).alias("label"))


def fact_time_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Update-time bounds of current observation submissions with the interval label."""
    return time_bounds(current(spark, base, "observation_submissions"))


def run_daily_refresh(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """The daily entry point: publish project facts, then observation status, each replaced whole.

    Returns one row per published table with its row count and the update-time
    label of the data it was built from.
    """
    out_root = out_root.rstrip("/")
    projects = publish_project_facts(spark, base, f"{out_root}/project_facts",
                                     f"{out_root}/snapshots/project_facts")
    status = publish_observation_status(spark, base, f"{out_root}/observation_status",
                                        f"{out_root}/snapshots/observation_status")
    label = fact_time_bounds(spark, base).select("label")
    summary = (projects.agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit("project_facts"))
               .unionByName(status.agg(F.count(F.lit(1)).alias("rows"))
                            .withColumn("table_name", F.lit("observation_status"))))
    return summary.crossJoin(label).select("table_name", "rows", F.lit(out_root).alias("location"),
                                           F.col("label").alias("interval_label"))


def daily_batch_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily refresh into the published folder under the session's shared folder."""
    return run_daily_refresh(spark, base, f"{shared_dir(spark)}/published")


# Equivalent SQL (DuckDB, over the landed tables as views) stating what the jobs
# above return; the tests compare each job with its statement.

SUBMISSION_APP_ROUTING_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), a AS (SELECT _id, coalesce(lower(appInformation.appName), 'fieldkit') AS app_name FROM cur)
SELECT _id AS submission_id, app_name,
       CASE app_name WHEN 'fieldkit' THEN 'survey' WHEN 'learnhub' THEN 'integrated' ELSE 'dropped' END AS branch
FROM a
"""

FACT_TIME_BOUNDS_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
)
SELECT min(updatedAt) AS min_time, max(updatedAt) AS max_time,
       strftime(timezone('UTC', min(updatedAt)), '%Y-%m-%-d') || '_'
         || strftime(timezone('UTC', max(updatedAt)), '%Y-%m-%-d') AS label
FROM cur
"""

OBSERVATION_STATUS_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), users AS (
  SELECT user_id, coalesce(profile['usersubtype'], '') AS p_role,
         coalesce(profile['district'], '') AS p_district, coalesce(profile['schoolname'], '') AS p_school
  FROM user_profiles WHERE cardinality(profile) > 0
), s AS (
  SELECT c._id AS submission_id, c.status, c.createdBy AS user_id,
         coalesce(lower(c.appInformation.appName), 'fieldkit') AS app_name,
         sol.name AS solution_name, p.name AS program_name,
         strftime(timezone('UTC', c.updatedAt), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS completedDate,
         CASE WHEN c.evidencesStatus IS NULL THEN NULL
              WHEN len(list_filter(c.evidencesStatus,
                       lambda e: coalesce(e.notApplicable, false) AND e.name IS NULL)) > 0 THEN NULL
              ELSE array_to_string(list_transform(
                       list_filter(c.evidencesStatus, lambda e: coalesce(e.notApplicable, false)),
                       lambda e: e.name || ';'), '') END AS ecm_marked_na,
         u.p_role, u.p_district, u.p_school
  FROM cur c
  JOIN solutions sol ON sol._id = c.solutionId AND sol.type = 'observation'
  JOIN programs p ON p._id = c.programId
  JOIN users u ON u.user_id = c.createdBy
), roles_x AS (
  SELECT _source.data.userId AS user_id, unnest(_source.data.roles) AS r FROM user_roles WHERE _type = '_doc'
), re AS (SELECT user_id, r.roleId AS role_id, unnest(r.entities) AS entity_id FROM roles_x),
tele AS (SELECT _id AS entity_id, unnest(telemetry_entities) AS m FROM entities),
places AS (
  SELECT DISTINCT re.user_id, ro.title AS role_title, tele.m['district_name'] AS district_name,
         tele.m['school_name'] AS school_name
  FROM re JOIN roles ro ON ro._id = re.role_id JOIN tele ON tele.entity_id = re.entity_id
)
SELECT s.submission_id, s.status, s.user_id, s.app_name, s.solution_name, s.program_name, s.completedDate,
       s.ecm_marked_na, pl.role_title, pl.district_name, pl.school_name
FROM s LEFT JOIN places pl ON pl.user_id = s.user_id WHERE s.app_name = 'fieldkit'
UNION
SELECT submission_id, status, user_id, app_name, solution_name, program_name, completedDate, ecm_marked_na,
       p_role, p_district, p_school
FROM s WHERE app_name = 'learnhub'
"""

OBSERVATION_STATUS_TABLE_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), users AS (""" + USER_PROFILE_COLUMNS_SQL + """), s AS (
  SELECT c._id AS submission_id, c.status,
         strftime(timezone('UTC', c.updatedAt), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS completedDate,
         c.createdBy AS user_id, c.entityId AS entity_id, c.entityExternalId AS entity_externalId,
         c.entityType AS entity_type, c.entityInformation.name AS entity_name, c.solutionId AS solution_id,
         c.solutionExternalId AS solution_externalId, sol.name AS solution_name,
         CASE WHEN c.isRubricDriven AND c.criteriaLevelReport THEN 'observation_with_rubric'
              ELSE 'observation_with_out_rubric' END AS solution_type,
         c.programId AS program_id, c.programExternalId AS program_externalId, p.name AS program_name,
         coalesce(lower(c.appInformation.appName), 'fieldkit') AS app_name,
         CASE WHEN c.isAPrivateProgram THEN 'true' ELSE 'false' END AS private_program,
         CASE WHEN c.evidencesStatus IS NULL THEN NULL
              WHEN len(list_filter(c.evidencesStatus,
                       lambda e: coalesce(e.notApplicable, false) AND e.name IS NULL)) > 0 THEN NULL
              ELSE array_to_string(list_transform(
                       list_filter(c.evidencesStatus, lambda e: coalesce(e.notApplicable, false)),
                       lambda e: e.name || ';'), '') END AS ecm_marked_na,
         u.channel, 'fieldkit' AS parent_channel
  FROM cur c
  JOIN solutions sol ON sol._id = c.solutionId AND sol.type = 'observation'
  JOIN programs p ON p._id = c.programId
  JOIN users u ON u.user_id = c.createdBy
), roles_x AS (
  SELECT _source.data.userId AS user_id, unnest(_source.data.roles) AS r FROM user_roles WHERE _type = '_doc'
), re AS (SELECT user_id, r.roleId AS role_id, unnest(r.entities) AS entity_id FROM roles_x),
tele AS (SELECT _id AS entity_id, unnest(telemetry_entities) AS m FROM entities),
places AS (
  SELECT DISTINCT re.user_id, ro.title AS role_title, m['state_name'] AS state_name,
         m['district_name'] AS district_name, m['block_name'] AS block_name, m['cluster_name'] AS cluster_name,
         m['school_id'] AS school_id, m['school_name'] AS school_name, m['school_externalId'] AS school_externalId
  FROM re JOIN roles ro ON ro._id = re.role_id JOIN tele ON tele.entity_id = re.entity_id
)
SELECT s.*, NULL AS organisation_name, pl.* EXCLUDE (user_id)
FROM s LEFT JOIN places pl ON pl.user_id = s.user_id WHERE s.app_name = 'fieldkit'
UNION
SELECT s.*, u.organisation_name, u.role_title, u.state_name, u.district_name, u.block_name, u.cluster_name,
       u.school_id, u.school_name, u.school_externalId
FROM s JOIN users u ON u.user_id = s.user_id WHERE s.app_name = 'learnhub'
"""

WIDE_FACT_REFRESH_SQL = """
SELECT 'projects' AS published_table, CAST(timezone('UTC', updatedAt) AS DATE) AS day, count(*) AS documents
FROM (SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1)
WHERE userId IN (SELECT user_id FROM user_profiles WHERE cardinality(profile) > 0)
GROUP BY ALL
UNION ALL
SELECT 'observation_status', CAST(left(completedDate, 10) AS DATE), count(DISTINCT submission_id)
FROM (""" + OBSERVATION_STATUS_TABLE_SQL + """)
GROUP BY ALL
"""
