"""Answer-level jobs: emitted answer rows, matrix instances, rejects, geofence, scores.

All of them start from the current completed version of each submission and
expand its answers map within the row. Lookups join fixed catalogs (questions,
criteria, solutions) that the planner broadcasts by size, or the entity table,
which grows and is joined by key with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfacts.functions import json_values as jv
from fieldfacts.functions.geo import geofence_verdict, parse_gps
from fieldfacts.operators.answers import (EMITTED_TYPES, answer_units, with_emitted_rows,
                                          explode_answers, explode_matrix, option_catalog)
from fieldfacts.operators.catalog import question_section_rows
from fieldfacts.plans.catalog import QUESTION_SECTIONS_SQL
from fieldfacts.operators.places import district_of_entity
from fieldfacts.session import shared_dir
from fieldfacts.sources.sinks import replace_table
from fieldfacts.sources.tables import current_completed, current_completed_submissions, read_table

# Fields an answer must carry for the answer facts to use it, in report order.
REQUIRED_ANSWER_FIELDS = ["value", "payload", "remarks", "fileName", "criteriaId", "evidenceMethod"]


def option_rows(subs: DataFrame, questions: DataFrame, *keep: str) -> DataFrame:
    """Emitted answer rows of the given submissions (see ``emitted_rows``).

    Top-level answers must be of an emitted response type; matrix children are
    not filtered by type. Answers whose question is unknown are dropped.
    """
    answers = explode_answers(subs, *keep)
    answers = answers.where(F.col("answer.responseType").isin(EMITTED_TYPES))
    units = answer_units(answers, *keep)
    cat = option_catalog(questions)
    units = units.join(cat, units["unit.qid"] == cat["q_id"], "inner")
    rows = with_emitted_rows(units.select(*keep, F.col("unit.qid").alias("question_id"), "instance_id", "unit",
                                          "parent", "q_external_id", "q_text", "q_response_type", "q_options"))
    return rows.drop("q_options")


def answer_option_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per chosen option, free value or unanswered marker of completed answers."""
    subs = current_completed_submissions(spark, base, "answers")
    rows = option_rows(subs, read_table(spark, base, "questions"), "_id", "kind")
    return rows.select(F.col("_id").alias("submission_id"), "kind", "question_id",
                       "instance_id", F.col("row.answer").alias("answer"),
                       F.col("row.label").alias("label"))


def matrix_instance_answers(spark: SparkSession, base: str) -> DataFrame:
    """One row per matrix instance and child answer of completed observation submissions."""
    subs = current_completed(spark, base, "observation_submissions", "answers")
    answers = explode_answers(subs, "_id")
    rows = explode_matrix(answers, "_id")
    return rows.select(
        F.col("_id").alias("submission_id"), F.col("parent_qid").alias("parent_question_id"),
        "instance_id", F.col("child.qid").alias("child_question_id"),
        F.col("child.responseType").alias("child_response_type"),
        jv.json_text(F.col("child.value"), F.col("child.value_text")).alias("child_value"),
        F.coalesce(F.size("child.fileName"), F.lit(0)).cast("int").alias("child_file_count"))


def answer_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Answers the answer facts drop for a missing field, with the absent field names.

    Kept as their own table next to the facts, so dropped answers stay visible.
    """
    subs = current_completed(spark, base, "observation_submissions", "answers", "title") \
        .where(F.col("answers").isNotNull())
    answers = explode_answers(subs, "_id", "title")
    reasons = F.array_compact(F.array(
        *[F.when(F.col(f"answer.{name}").isNull(), F.lit(name)) for name in REQUIRED_ANSWER_FIELDS],
        F.when(F.col("title").isNull(), F.lit("title"))))
    return (answers.select(F.col("_id").alias("submission_id"),
                           F.col("answer.qid").alias("question_id"), reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def answer_rejects_published(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected answers as their own table next to the published facts; return it."""
    path = f"{shared_dir(spark)}/published/answer_rejects"
    return replace_table(answer_rejects(spark, base), path)


def geofence_rows(spark: SparkSession, base: str, *keep: str) -> DataFrame:
    """Each completed observation answer with the geofence verdict against its school."""
    subs = current_completed(spark, base, "observation_submissions", "answers", "entityId", *keep)
    answers = explode_answers(subs, "_id", "entityId", *keep)
    ents = read_table(spark, base, "entities").select(
        F.col("_id").alias("_eid"), parse_gps(F.col("metaInformation.gpsLocation")).alias("school_pt"))
    rows = answers.join(ents, answers["entityId"] == ents["_eid"], "left")
    verdict, metres = geofence_verdict(F.col("school_pt"), parse_gps(F.col("answer.gpsLocation")))
    return rows.select(F.col("_id").alias("submission_id"), "entityId", *keep,
                       F.col("answer.qid").alias("question_id"),
                       verdict.alias("location_validated_with_geotag"), metres.alias("distance_in_meters"))


def answer_geofence_check(spark: SparkSession, base: str) -> DataFrame:
    """Geofence verdict (200 m around the school) of each completed observation answer."""
    return geofence_rows(spark, base).select(
        "submission_id", "question_id", "location_validated_with_geotag", "distance_in_meters")


def geofence_verification_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per solution and district: how completed answers fare against the school geofence."""
    rows = geofence_rows(spark, base, "solutionId")
    districts = district_of_entity(read_table(spark, base, "entities"))
    rows = rows.join(districts, rows["entityId"] == districts["entity_id"], "left")
    v = F.col("location_validated_with_geotag")
    out = rows.groupBy(F.col("solutionId").alias("solution_id"), "district_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(v == "verified", True)).alias("verified"),
        F.count(F.when(v == "not verified", True)).alias("not_verified"),
        F.count(F.when(v == "gps location not found for school", True)).alias("no_school_gps"),
        F.count(F.when(v == "gps location not found for question", True)).alias("no_answer_gps"))
    checked = F.col("verified") + F.col("not_verified")
    return out.withColumn("verified_share",
                          F.when(checked > 0, F.col("verified") / checked).cast("double"))


def answer_points_scores(spark: SparkSession, base: str) -> DataFrame:
    """Submission and answer scores on completed answers of points-scored solutions."""
    cols = ["answers", "solutionId", "pointsBasedMaxScore", "pointsBasedScoreAchieved",
            "pointsBasedPercentageScore"]
    subs = current_completed_submissions(spark, base, *cols)
    sol = read_table(spark, base, "solutions").select(
        F.col("_id").alias("_sid"), F.col("scoringSystem"))
    subs = subs.join(sol, subs["solutionId"] == sol["_sid"], "left")
    answers = explode_answers(subs, "_id", "kind", "scoringSystem", *cols[1:])
    points = F.coalesce(F.col("scoringSystem") == "pointsBasedScoring", F.lit(False))

    def pick(c):
        return F.when(points, c).cast("double")
    return answers.select(
        F.col("_id").alias("submission_id"), "kind", F.col("answer.qid").alias("question_id"),
        pick(F.col("pointsBasedMaxScore")).alias("totalScore"),
        pick(F.col("pointsBasedScoreAchieved")).alias("scoreAchieved"),
        pick(F.col("pointsBasedPercentageScore")).alias("totalpercentage"),
        pick(F.col("answer.maxScore")).alias("maxScore"),
        pick(F.col("answer.scoreAchieved")).alias("minScore"),
        pick(F.col("answer.percentageScore")).alias("percentageScore"),
        pick(F.col("answer.pointsBasedScoreInParent")).alias("pointsBasedScoreInParent"))


def matrix_parent_rows(spark: SparkSession, base: str) -> DataFrame:
    """Matrix children with their parent question's context; unresolved parents drop out."""
    mia = matrix_instance_answers_with_parent(spark, base)
    q = read_table(spark, base, "questions").select(
        F.col("_id").alias("_pq"), F.get(F.col("question"), 0).alias("instanceParentQuestion"),
        F.col("externalId").alias("instanceParentExternalId"))
    sec = question_section_rows(read_table(spark, base, "criteria_questions")).select(
        F.col("criteria_id").alias("_sc"), F.col("question_id").alias("_sq"),
        F.col("section").alias("instanceParentSection"))
    crit = read_table(spark, base, "criteria_questions").select(
        F.col("_id").alias("_cid"), F.col("externalId").alias("instanceParentCriteriaExternalId"),
        F.col("name").alias("instanceParentCriteriaName"))
    rows = mia.join(q, mia["parent_question_id"] == q["_pq"], "inner")
    rows = rows.join(sec, (rows["parent_criteria_id"] == sec["_sc"])
                     & (rows["parent_question_id"] == sec["_sq"]), "inner")
    rows = rows.join(crit, rows["parent_criteria_id"] == crit["_cid"], "left")
    return rows


def matrix_instance_answers_with_parent(spark: SparkSession, base: str) -> DataFrame:
    subs = current_completed(spark, base, "observation_submissions", "answers")
    return explode_matrix(explode_answers(subs, "_id"), "_id").select(
        F.col("_id").alias("submission_id"), F.col("parent_qid").alias("parent_question_id"),
        "parent_criteria_id", "parent_ecm", "instance_id",
        F.col("child.qid").alias("child_question_id"), "child")


def matrix_parent_context(spark: SparkSession, base: str) -> DataFrame:
    """Each matrix child answer labelled with its parent question's text, ids and section."""
    rows = matrix_parent_rows(spark, base)
    return rows.select(
        "submission_id", "instance_id", "child_question_id", "instanceParentQuestion",
        F.col("parent_question_id").alias("instanceParentId"),
        F.lit("matrix").alias("instanceParentResponsetype"), "instanceParentExternalId",
        F.col("parent_criteria_id").alias("instanceParentCriteriaId"),
        "instanceParentCriteriaExternalId", "instanceParentCriteriaName", "instanceParentSection")


def question_response_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per question, how often each (answer, label) was given, with its share.

    The emitted rows are aggregated once; the per-question totals are a second,
    map-side combined aggregation over those aggregates, joined back by
    question. A free-text question can have as many distinct answers as
    submissions, so no step gathers one question's answers into one task.
    """
    rows = answer_option_rows(spark, base)
    per = rows.groupBy("question_id", "answer", "label").agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("submission_id").alias("submissions"))
    totals = per.groupBy(F.col("question_id").alias("_tq")).agg(F.sum("responses").alias("_total"))
    q = read_table(spark, base, "questions").select(
        F.col("_id").alias("_qid"), F.col("externalId").alias("question_external_id"))
    out = per.join(totals, per["question_id"].eqNullSafe(totals["_tq"]), "inner") \
             .join(q, per["question_id"] == q["_qid"], "left")
    return out.select("question_id", "question_external_id", "answer", "label", "responses",
                      "submissions", (F.col("responses") / F.col("_total")).alias("share"))


# Equivalent SQL (DuckDB, over the landed tables as views) stating what the jobs
# above return; the tests compare each job with its statement.

ANSWER_OPTION_ROWS_SQL = r"""
WITH cur AS (
  SELECT _id, 'observation' AS kind, answers, completedDate FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
  UNION ALL
  SELECT _id, 'survey' AS kind, answers, completedDate FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), top AS (SELECT _id, kind, unnest(map_values(answers)) AS a FROM cur WHERE completedDate IS NOT NULL),
top2 AS (
  SELECT _id, kind, a.qid AS qid, a.value AS v, a.payload.labels AS labels,
         coalesce(a.responseType = 'matrix' AND json_valid(a.value) AND json_type(a.value) = 'ARRAY'
                  AND json_array_length(a.value) > 0, false) AS expand
  FROM top WHERE a.responseType IN ('text', 'radio', 'multiselect', 'slider', 'number', 'date', 'matrix')
), inst AS (
  SELECT _id, kind, v, unnest(range(1, CAST(json_array_length(v) AS BIGINT) + 1)) AS i FROM top2 WHERE expand
), kids AS (
  SELECT _id, kind, i, json_extract(v, '$[' || (i - 1) || ']') AS inst,
         unnest(json_keys(json_extract(v, '$[' || (i - 1) || ']'))) AS k FROM inst
), kids2 AS (
  SELECT _id, kind, i, json_extract(inst, '$."' || k || '"') AS c FROM kids
), units AS (
  SELECT _id, kind, qid, NULL::INTEGER AS instance_id, v, labels FROM top2 WHERE NOT expand
  UNION ALL
  SELECT _id, kind, json_extract_string(c, '$.qid'), CAST(i AS INTEGER), json_extract(c, '$.value')::VARCHAR,
         json_extract_string(c, '$.payload.labels[*]') FROM kids2
), k AS (
  SELECT units.*, q.options AS opts,
         CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) END AS kt,
         CASE WHEN v IS NOT NULL AND json_valid(v) THEN json(v)::VARCHAR END AS cv,
         CASE WHEN v IS NULL OR NOT json_valid(v) THEN NULL
              WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') ELSE json(v)::VARCHAR END AS shown
  FROM units JOIN questions q ON q._id = units.qid
), elems AS (
  SELECT _id, kind, qid, instance_id, opts, unnest(json_extract(v, '$[*]')) AS e FROM k WHERE kt = 'ARRAY'
)
SELECT _id AS submission_id, kind, qid AS question_id, instance_id, shown AS answer, labels[1] AS label
FROM k WHERE coalesce(len(opts), 0) = 0 AND coalesce(len(labels), 0) > 0
UNION ALL
SELECT _id, kind, qid, instance_id, shown, coalesce(labels[1], '')
FROM (SELECT *, unnest(list_filter(opts, lambda o: json_valid(o.value) AND json(o.value)::VARCHAR = cv)) AS o
      FROM k WHERE kt IN ('VARCHAR', 'BIGINT'))
UNION ALL
SELECT _id, kind, qid, instance_id,
       CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') ELSE json(e)::VARCHAR END, o.label
FROM (SELECT *, unnest(list_filter(opts, lambda o: json_valid(o.value) AND json(o.value)::VARCHAR = json(e)::VARCHAR)) AS o
      FROM elems)
UNION ALL
SELECT _id, kind, qid, instance_id, '', '' FROM k WHERE kt = 'VARCHAR' AND shown = ''
"""

MATRIX_INSTANCE_ANSWERS_SQL = r"""
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), top AS (SELECT _id, unnest(map_values(answers)) AS a FROM cur WHERE completedDate IS NOT NULL),
m AS (
  SELECT _id, a.qid AS parent_qid, a.value AS v FROM top
  WHERE a.responseType = 'matrix' AND json_valid(a.value) AND json_type(a.value) = 'ARRAY'
), inst AS (SELECT *, unnest(range(1, CAST(json_array_length(v) AS BIGINT) + 1)) AS i FROM m),
kids AS (
  SELECT _id, parent_qid, i, json_extract(v, '$[' || (i - 1) || ']') AS inst,
         unnest(json_keys(json_extract(v, '$[' || (i - 1) || ']'))) AS k FROM inst
), kids2 AS (SELECT *, json_extract(inst, '$."' || k || '"') AS c FROM kids)
SELECT _id AS submission_id, parent_qid AS parent_question_id, CAST(i AS INTEGER) AS instance_id,
       json_extract_string(c, '$.qid') AS child_question_id,
       json_extract_string(c, '$.responseType') AS child_response_type,
       json_extract(c, '$.value')::VARCHAR AS child_value,
       CAST(coalesce(json_array_length(c, '$.fileName'), 0) AS INTEGER) AS child_file_count
FROM kids2
"""

ANSWER_REJECTS_SQL = """
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), a AS (
  SELECT _id, title, unnest(map_values(answers)) AS a FROM cur
  WHERE completedDate IS NOT NULL AND answers IS NOT NULL
), r AS (
  SELECT _id AS submission_id, a.qid AS question_id,
         list_filter([CASE WHEN a.value IS NULL THEN 'value' END, CASE WHEN a.payload IS NULL THEN 'payload' END,
                      CASE WHEN a.remarks IS NULL THEN 'remarks' END,
                      CASE WHEN a.fileName IS NULL THEN 'fileName' END,
                      CASE WHEN a.criteriaId IS NULL THEN 'criteriaId' END,
                      CASE WHEN a.evidenceMethod IS NULL THEN 'evidenceMethod' END,
                      CASE WHEN title IS NULL THEN 'title' END], lambda x: x IS NOT NULL) AS reasons
  FROM a
)
SELECT * FROM r WHERE len(reasons) > 0
"""

ANSWER_POINTS_SCORES_SQL = """
WITH cur AS (
  SELECT _id, 'observation' AS kind, solutionId, pointsBasedMaxScore, pointsBasedScoreAchieved,
         pointsBasedPercentageScore, answers, completedDate FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
  UNION ALL
  SELECT _id, 'survey' AS kind, solutionId, pointsBasedMaxScore, pointsBasedScoreAchieved,
         pointsBasedPercentageScore, answers, completedDate FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), a AS (
  SELECT c.*, coalesce(s.scoringSystem = 'pointsBasedScoring', false) AS pts, unnest(map_values(answers)) AS a
  FROM cur c LEFT JOIN solutions s ON s._id = c.solutionId WHERE c.completedDate IS NOT NULL
)
SELECT _id AS submission_id, kind, a.qid AS question_id,
       CASE WHEN pts THEN pointsBasedMaxScore END AS totalScore,
       CASE WHEN pts THEN pointsBasedScoreAchieved END AS scoreAchieved,
       CASE WHEN pts THEN pointsBasedPercentageScore END AS totalpercentage,
       CASE WHEN pts THEN a.maxScore END AS maxScore, CASE WHEN pts THEN a.scoreAchieved END AS minScore,
       CASE WHEN pts THEN a.percentageScore END AS percentageScore,
       CASE WHEN pts THEN a.pointsBasedScoreInParent END AS pointsBasedScoreInParent
FROM a
"""

QUESTION_RESPONSE_DISTRIBUTION_SQL = """
WITH r AS (""" + ANSWER_OPTION_ROWS_SQL + """),
g AS (SELECT question_id, answer, label, count(*) AS responses, count(DISTINCT submission_id) AS submissions
      FROM r GROUP BY question_id, answer, label),
t AS (SELECT question_id, count(*) AS total FROM r GROUP BY question_id)
SELECT g.question_id, q.externalId AS question_external_id, g.answer, g.label, g.responses, g.submissions,
       g.responses / t.total AS share
FROM g JOIN t ON t.question_id IS NOT DISTINCT FROM g.question_id LEFT JOIN questions q ON q._id = g.question_id
"""

MATRIX_PARENT_CONTEXT_SQL = r"""
WITH cur AS (
  SELECT * FROM observation_submissions
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), top AS (SELECT _id, unnest(map_values(answers)) AS a FROM cur WHERE completedDate IS NOT NULL),
m AS (
  SELECT _id, a.qid AS parent_qid, a.criteriaId AS parent_cid, a.value AS v FROM top
  WHERE a.responseType = 'matrix' AND json_valid(a.value) AND json_type(a.value) = 'ARRAY'
), inst AS (SELECT *, unnest(range(1, CAST(json_array_length(v) AS BIGINT) + 1)) AS i FROM m),
kids AS (
  SELECT _id, parent_qid, parent_cid, i, json_extract(v, '$[' || (i - 1) || ']') AS inst,
         unnest(json_keys(json_extract(v, '$[' || (i - 1) || ']'))) AS k FROM inst
), rows AS (
  SELECT _id, parent_qid, parent_cid, i, json_extract_string(json_extract(inst, '$."' || k || '"'), '$.qid') AS cq
  FROM kids
), sec AS (""" + QUESTION_SECTIONS_SQL + """)
SELECT r._id AS submission_id, CAST(r.i AS INTEGER) AS instance_id, r.cq AS child_question_id,
       q.question[1] AS instanceParentQuestion, r.parent_qid AS instanceParentId,
       'matrix' AS instanceParentResponsetype, q.externalId AS instanceParentExternalId,
       r.parent_cid AS instanceParentCriteriaId, c.externalId AS instanceParentCriteriaExternalId,
       c.name AS instanceParentCriteriaName, sec.section AS instanceParentSection
FROM rows r JOIN questions q ON q._id = r.parent_qid
JOIN sec ON sec.criteria_id = r.parent_cid AND sec.question_id = r.parent_qid
LEFT JOIN criteria_questions c ON c._id = r.parent_cid
"""
