"""Improvement project jobs: the published project fact table and task reports.

A project fans out to one row per category × task × attachment × sub-task of
that task. The fan-out happens within each row (no shuffle) after the version
pick, and the user join is a key join on the creator id that AQE splits when one
account holds a large share of the projects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfacts.functions.evidence import EVIDENCE_BASE
from fieldfacts.functions.formats import flag_text, iso_seconds, squeeze_lower
from fieldfacts.session import shared_dir
from fieldfacts.sources.sinks import replace_table, write_json_snapshot
from fieldfacts.sources.tables import current, profiles

# Parameter: the day against which task end dates count as passed.
AS_OF = dt.date(2025, 7, 1)

PROJECT_FACT_COLUMNS = [
    "project_id", "project_title", "project_created_type", "status_of_project",
    "project_completed_date", "area_of_improvement", "task_id", "sub_task_id", "task_evidence",
    "task_evidence_status", "project_deleted_flag", "task_deleted_flag", "sub_task_deleted_flag",
    "createdBy", "district_name", "school_name",
]


# Parameter: the parent channel stamped on every row of the wide project table.
PARENT_CHANNEL = "fieldkit"

PROJECT_TABLE_COLUMNS = [
    "project_id", "project_created_type", "project_title", "project_title_editable", "project_description",
    "project_goal", "project_duration", "project_created_date", "project_updated_date",
    "project_completed_date", "project_last_sync", "project_deleted_flag", "project_terms_and_condition",
    "status_of_project", "area_of_improvement", "program_id", "program_externalId", "program_name",
    "private_program", "createdBy", "parent_channel",
    "task_id", "tasks", "task_assigned_to", "task_start_date", "task_end_date", "tasks_date", "tasks_status",
    "task_remarks", "task_evidence", "task_evidence_status", "task_deleted_flag",
    "sub_task_id", "sub_task", "sub_task_status", "sub_task_date", "sub_task_start_date", "sub_task_end_date",
    "sub_task_deleted_flag",
    "school_name", "school_id", "school_externalId", "district_name", "block_name", "cluster_name",
    "state_name", "channel", "designation", "organisation_name",
]


def project_rows(projects: DataFrame, user_profiles: DataFrame, columns: list[str],
                 evidence_base: str = EVIDENCE_BASE, parent_channel: str = PARENT_CHANNEL) -> DataFrame:
    """Distinct project × category × task × attachment × sub-task rows, limited to ``columns``.

    ``projects`` are current versions; ``user_profiles`` existing profiles. A null
    or empty array contributes one null element; projects of unknown creators
    give no rows; deleted items stay, flagged. Task and sub-task dates stay as the
    texts the apps sent; designation is the creator's subtype, NULL when empty.
    """
    prof = F.col("profile")
    users = user_profiles.select(
        "user_id", *[F.coalesce(prof.getItem(k), F.lit("")).alias(c) for c, k in [
            ("school_name", "schoolname"), ("school_id", "school"), ("school_externalId", "schooludisecode"),
            ("district_name", "district"), ("block_name", "block"), ("cluster_name", "cluster"),
            ("state_name", "state"), ("channel", "rootorgid"), ("organisation_name", "orgname")]],
        F.nullif(prof.getItem("usersubtype"), F.lit("")).alias("designation"))
    # Join the creator per project, before the fan-out, so the shuffle moves
    # projects rather than their expanded rows.
    p = projects.join(users, projects["userId"] == users["user_id"], "inner")
    p = (p.withColumn("category", F.explode_outer("categories"))
          .withColumn("task", F.explode_outer("tasks"))
          .withColumn("attachment", F.explode_outer("task.attachments"))
          .withColumn("sub_task", F.explode_outer("task.children")))
    evidence = F.when(F.col("attachment.sourcePath").isNotNull(),
                      F.concat(F.lit(evidence_base), F.col("attachment.sourcePath")))
    rows = p.select(
        F.col("_id").alias("project_id"),
        F.when(F.col("projectTemplateId").isNotNull(), F.lit("project imported from library"))
         .otherwise(F.lit("user created project")).alias("project_created_type"),
        F.coalesce(F.col("solutionInformation.name"), F.col("title")).alias("project_title"),
        F.col("title").alias("project_title_editable"), F.col("description").alias("project_description"),
        F.col("metaInformation.goal").alias("project_goal"),
        F.col("metaInformation.duration").alias("project_duration"),
        iso_seconds(F.col("createdAt")).alias("project_created_date"),
        iso_seconds(F.col("updatedAt")).alias("project_updated_date"),
        F.when(F.col("status") == "completed", iso_seconds(F.col("updatedAt"))).alias("project_completed_date"),
        iso_seconds(F.col("syncedAt")).alias("project_last_sync"),
        flag_text(F.col("isDeleted")).alias("project_deleted_flag"),
        flag_text(F.col("hasAcceptedTAndC")).alias("project_terms_and_condition"),
        F.col("status").alias("status_of_project"), F.col("category.name").alias("area_of_improvement"),
        F.col("programId").alias("program_id"), F.col("programExternalId").alias("program_externalId"),
        F.col("programInformation.name").alias("program_name"),
        flag_text(F.col("isAPrivateProgram")).alias("private_program"),
        F.col("userId").alias("createdBy"), F.lit(parent_channel).alias("parent_channel"),
        F.col("task._id").alias("task_id"), F.col("task.name").alias("tasks"),
        F.col("task.assignee").alias("task_assigned_to"), F.col("task.startDate").alias("task_start_date"),
        F.col("task.endDate").alias("task_end_date"), iso_seconds(F.col("task.syncedAt")).alias("tasks_date"),
        F.col("task.status").alias("tasks_status"), F.col("task.remarks").alias("task_remarks"),
        evidence.alias("task_evidence"), evidence.isNotNull().alias("task_evidence_status"),
        flag_text(F.col("task.isDeleted")).alias("task_deleted_flag"),
        F.col("sub_task._id").alias("sub_task_id"), F.col("sub_task.name").alias("sub_task"),
        F.col("sub_task.status").alias("sub_task_status"),
        iso_seconds(F.col("sub_task.syncedAt")).alias("sub_task_date"),
        F.col("sub_task.startDate").alias("sub_task_start_date"),
        F.col("sub_task.endDate").alias("sub_task_end_date"),
        flag_text(F.col("sub_task.isDeleted")).alias("sub_task_deleted_flag"),
        "school_name", "school_id", "school_externalId", "district_name", "block_name", "cluster_name",
        "state_name", "channel", "designation", "organisation_name")
    return rows.select(*columns).distinct()


_PROJECT_READ = ["projectTemplateId", "title", "status", "userId", "solutionInformation", "isDeleted", "categories",
                 "tasks", "description", "programId", "programExternalId", "programInformation", "metaInformation",
                 "createdAt", "syncedAt", "hasAcceptedTAndC", "isAPrivateProgram"]


def project_facts(spark: SparkSession, base: str) -> DataFrame:
    """The project fact table: one row per project item with the creator's place."""
    return project_rows(current(spark, base, "projects", *_PROJECT_READ), profiles(spark, base), PROJECT_FACT_COLUMNS)


def project_fact_table(spark: SparkSession, base: str) -> DataFrame:
    """The wide project table with every project, task, sub-task and creator column."""
    return project_rows(current(spark, base, "projects", *_PROJECT_READ), profiles(spark, base), PROJECT_TABLE_COLUMNS)


def publish_project_facts(spark: SparkSession, base: str, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Rebuild the project fact table, replace the published table and write a JSON-lines snapshot.

    The rows are written once to the table; the snapshot is written from the
    table just published, so both hold the same rows without recomputing them.
    """
    published = replace_table(project_facts(spark, base), table_dir)
    write_json_snapshot(published, snapshot_dir)
    return published


def project_facts_published(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild and publish the project fact table under the shared folder; return the published rows.

    The table at ``<shared>/published/project_facts`` is replaced as a whole and
    a JSON-lines snapshot written beside it.
    """
    root = f"{shared_dir(spark)}/published"
    return publish_project_facts(spark, base, f"{root}/project_facts", f"{root}/snapshots/project_facts")


def project_task_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per current project: live, done and deleted tasks and sub-tasks, progress, evidence."""
    p = current(spark, base, "projects", "userId", "status", "tasks")
    tasks = F.coalesce(F.col("tasks"), F.array())
    live = F.filter(tasks, lambda t: ~F.coalesce(t.getField("isDeleted"), F.lit(False)))

    def done(x):
        return F.coalesce(squeeze_lower(x.getField("status")) == "completed", F.lit(False))

    subs = F.flatten(F.transform(live, lambda t: F.filter(
        F.coalesce(t.getField("children"), F.array().cast(
            "array<struct<_id:string,name:string,startDate:string,endDate:string,"
            "syncedAt:timestamp,status:string,isDeleted:boolean>>")),
        lambda s: ~F.coalesce(s.getField("isDeleted"), F.lit(False)))))
    n_tasks = F.size(live).cast("bigint")
    n_done = F.size(F.filter(live, done)).cast("bigint")
    return p.select(
        F.col("_id").alias("project_id"), F.col("userId").alias("user_id"),
        F.col("status").alias("status_of_project"),
        n_tasks.alias("tasks"), n_done.alias("tasks_done"),
        (F.size(tasks) - F.size(live)).cast("bigint").alias("deleted_tasks"),
        F.size(subs).cast("bigint").alias("sub_tasks"),
        F.size(F.filter(subs, done)).cast("bigint").alias("sub_tasks_done"),
        F.when(n_tasks > 0, n_done / n_tasks).alias("progress"),
        F.exists(live, lambda t: F.exists(F.coalesce(t.getField("attachments"), F.array().cast(
            "array<struct<sourcePath:string>>")), lambda a: a.getField("sourcePath").isNotNull()))
        .alias("has_evidence"))


def project_status_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Per creator district and project status: projects, creators, deleted and private."""
    p = current(spark, base, "projects", "userId", "status", "isDeleted", "isAPrivateProgram")
    users = profiles(spark, base).select(
        "user_id", F.coalesce(F.col("profile").getItem("district"), F.lit("")).alias("district_name"))
    rows = p.join(users, p["userId"] == users["user_id"], "inner")
    return rows.groupBy("district_name", "status").agg(
        F.count(F.lit(1)).alias("projects"),
        F.countDistinct("userId").alias("creators"),
        F.count(F.when(F.col("isDeleted"), True)).alias("deleted"),
        F.count(F.when(F.col("isAPrivateProgram"), True)).alias("private"))


def parse_task_date(text):
    """A task date text as a date: yyyy-MM-dd, dd/MM/yyyy or an ISO UTC timestamp."""
    shapes = {r"^\d{4}-\d{2}-\d{2}$": "yyyy-MM-dd", r"^\d{2}/\d{2}/\d{4}$": "dd/MM/yyyy",
              r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$": "yyyy-MM-dd'T'HH:mm:ss.SSSX"}
    return F.coalesce(*(F.when(text.rlike(shape), F.to_date(F.try_to_timestamp(text, F.lit(form))))
                        for shape, form in shapes.items()))


def task_overdue_report(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open tasks of live current projects whose end date lies before ``as_of``."""
    p = current(spark, base, "projects", "userId", "isDeleted", "tasks") \
        .where(~F.coalesce(F.col("isDeleted"), F.lit(False)))
    t = p.select(F.col("_id").alias("project_id"), F.col("userId").alias("user_id"),
                 F.explode("tasks").alias("t"))
    t = t.where(~F.coalesce(F.col("t.isDeleted"), F.lit(False))
                & ~F.coalesce(squeeze_lower(F.col("t.status")) == "completed", F.lit(False)))
    t = t.withColumn("end_date", parse_task_date(F.col("t.endDate")))
    t = t.where(F.col("end_date") < F.lit(as_of))
    return t.select("project_id", F.col("t._id").alias("task_id"), F.col("t.name").alias("task_name"),
                    "user_id", "end_date",
                    F.datediff(F.lit(as_of), F.col("end_date")).cast("int").alias("days_overdue"))


# Equivalent SQL (DuckDB, over the landed tables as views) stating what the jobs
# above return; the tests compare each job with its statement.

PROJECT_FACTS_SQL = """
WITH cur AS (
  SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), u AS (
  SELECT user_id, coalesce(profile['district'], '') AS district_name,
         coalesce(profile['schoolname'], '') AS school_name
  FROM user_profiles WHERE cardinality(profile) > 0
), c AS (
  SELECT p.*, unnest(CASE WHEN len(categories) > 0 THEN range(1, len(categories) + 1)
                          ELSE [NULL::BIGINT] END) AS ci FROM cur p
), t AS (
  SELECT c.*, unnest(CASE WHEN len(tasks) > 0 THEN range(1, len(tasks) + 1) ELSE [NULL::BIGINT] END) AS ti FROM c
), a AS (
  SELECT t.*, tasks[ti] AS task,
         unnest(CASE WHEN len(tasks[ti].attachments) > 0 THEN range(1, len(tasks[ti].attachments) + 1)
                     ELSE [NULL::BIGINT] END) AS ai FROM t
), st AS (
  SELECT a.*, unnest(CASE WHEN len(task.children) > 0 THEN range(1, len(task.children) + 1)
                          ELSE [NULL::BIGINT] END) AS si FROM a
)
SELECT DISTINCT st._id AS project_id, coalesce(st.solutionInformation.name, st.title) AS project_title,
       CASE WHEN st.projectTemplateId IS NOT NULL THEN 'project imported from library'
            ELSE 'user created project' END AS project_created_type,
       st.status AS status_of_project,
       CASE WHEN st.status = 'completed'
            THEN strftime(timezone('UTC', st.updatedAt), '%Y-%m-%dT%H:%M:%S') || '.000Z' END AS project_completed_date,
       st.categories[ci].name AS area_of_improvement, task._id AS task_id, task.children[si]._id AS sub_task_id,
       CASE WHEN task.attachments[ai].sourcePath IS NOT NULL
            THEN 'https://files.example.org/' || task.attachments[ai].sourcePath END AS task_evidence,
       task.attachments[ai].sourcePath IS NOT NULL AS task_evidence_status,
       CASE WHEN coalesce(st.isDeleted, false) THEN 'true' ELSE 'false' END AS project_deleted_flag,
       CASE WHEN coalesce(task.isDeleted, false) THEN 'true' ELSE 'false' END AS task_deleted_flag,
       CASE WHEN coalesce(task.children[si].isDeleted, false) THEN 'true' ELSE 'false' END AS sub_task_deleted_flag,
       st.userId AS createdBy, u.district_name, u.school_name
FROM st JOIN u ON u.user_id = st.userId
"""

PROJECT_TASK_PROGRESS_SQL = """
WITH cur AS (
  SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), y AS (
  SELECT _id, userId, status, coalesce(len(tasks), 0) AS all_tasks,
         coalesce(list_filter(tasks, lambda t: NOT coalesce(t.isDeleted, false)), []) AS live
  FROM cur
), z AS (
  SELECT *, flatten(list_transform(live, lambda t:
              coalesce(list_filter(t.children, lambda s: NOT coalesce(s.isDeleted, false)), []))) AS subs
  FROM y
), n AS (
  SELECT *, len(live) AS n_tasks,
         len(list_filter(live, lambda t: coalesce(regexp_replace(lower(t.status), '\\s+', '', 'g') = 'completed', false))) AS n_done
  FROM z
)
SELECT _id AS project_id, userId AS user_id, status AS status_of_project, n_tasks AS tasks, n_done AS tasks_done,
       all_tasks - n_tasks AS deleted_tasks, len(subs) AS sub_tasks,
       len(list_filter(subs, lambda s: coalesce(regexp_replace(lower(s.status), '\\s+', '', 'g') = 'completed', false)))
         AS sub_tasks_done,
       CASE WHEN n_tasks > 0 THEN n_done / n_tasks END AS progress,
       len(list_filter(live, lambda t: len(list_filter(coalesce(t.attachments, []),
           lambda a: a.sourcePath IS NOT NULL)) > 0)) > 0 AS has_evidence
FROM n
"""

PROJECT_STATUS_BY_DISTRICT_SQL = """
WITH cur AS (
  SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), u AS (
  SELECT user_id, coalesce(profile['district'], '') AS district_name
  FROM user_profiles WHERE cardinality(profile) > 0
)
SELECT u.district_name, p.status, count(*) AS projects, count(DISTINCT p.userId) AS creators,
       count(*) FILTER (WHERE p.isDeleted) AS deleted, count(*) FILTER (WHERE p.isAPrivateProgram) AS private
FROM cur p JOIN u ON u.user_id = p.userId GROUP BY u.district_name, p.status
"""

TASK_OVERDUE_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), t AS (
  SELECT _id, userId, unnest(tasks) AS t FROM cur WHERE NOT coalesce(isDeleted, false)
), p AS (
  SELECT *, coalesce(CAST(try_strptime(t.endDate, '%Y-%m-%d') AS DATE),
                     CAST(try_strptime(t.endDate, '%d/%m/%Y') AS DATE),
                     CAST(try_strptime(t.endDate, '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE)) AS end_date
  FROM t
  WHERE NOT coalesce(t.isDeleted, false)
    AND NOT coalesce(regexp_replace(lower(t.status), '\\s+', '', 'g') = 'completed', false)
)
SELECT _id AS project_id, t._id AS task_id, t.name AS task_name, userId AS user_id, end_date,
       CAST(DATE '2025-07-01' - end_date AS INTEGER) AS days_overdue
FROM p WHERE end_date < DATE '2025-07-01'
"""
