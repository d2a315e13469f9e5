"""What repeated observations show: progress of schools, standing of places, copied answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfacts.functions.geo import ellipsoid_distance_m, parse_gps
from fieldfacts.operators.places import PLACE_TYPES, place_hierarchy
from fieldfacts.operators.ranking import with_previous
from fieldfacts.plans.rubric import domain_score_rows
from fieldfacts.sources.tables import current, current_completed, read_table


def school_domain_progress(spark: SparkSession, base: str) -> DataFrame:
    """First and latest domain score of each entity and solution that was observed twice or more.

    The first and last observation are a minimum and a maximum, so a busy school is
    aggregated before the shuffle and never sorted.
    """
    subs = current_completed(spark, base, "observation_submissions", "solutionId", "entityId", "themes") \
        .where(F.col("entityId").isNotNull())
    rows = domain_score_rows(subs, read_table(spark, base, "solutions"), "entityId", "completedDate") \
        .where(F.col("domainScore").isNotNull())
    visit = F.struct("completedDate", "submission_id", "domainLevel", "domainScore")
    # A domain listed twice in a solution counts once.
    ends = rows.groupBy("entityId", "solution_id", "domainExternalId").agg(
        F.countDistinct("submission_id").alias("submissions"), F.min(visit).alias("first"), F.max(visit).alias("last"))
    return ends.where(F.col("submissions") > 1).select(
        F.col("entityId").alias("entity_id"), "solution_id", F.col("domainExternalId").alias("domain_external_id"), "submissions",
        F.col("first.completedDate").alias("first_completed"), F.col("last.completedDate").alias("last_completed"),
        F.col("first.domainLevel").cast("string").alias("first_level"), F.col("last.domainLevel").cast("string").alias("last_level"),
        F.col("first.domainScore").alias("first_score"), F.col("last.domainScore").alias("last_score"),
        (F.col("last.domainScore") - F.col("first.domainScore")).alias("score_change"))


def place_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Latest scores of the observed entities in each state, district, block, cluster and school, per solution."""
    scored = read_table(spark, base, "solutions").where("scoringSystem = 'pointsBasedScoring'").select(F.col("_id").alias("solution_id"))
    subs = current_completed(spark, base, "observation_submissions", "solutionId", "entityId", "pointsBasedPercentageScore") \
        .where("entityId is not null and pointsBasedPercentageScore is not null")
    latest = (subs.join(scored, subs["solutionId"] == scored["solution_id"])
              .groupBy("solution_id", F.col("entityId").alias("entity_id"))
              .agg(F.max(F.struct("completedDate", "_id", "pointsBasedPercentageScore"))["pointsBasedPercentageScore"].alias("score")))
    entities = read_table(spark, base, "entities")
    places = place_hierarchy(entities).select("entity_id", F.explode(F.array(*(
        F.struct(F.lit(t).alias("place_type"), F.col(t).alias("place_id")) for t in PLACE_TYPES))).alias("place")) \
        .select("entity_id", "place.*").where("place_id is not null")
    cards = latest.join(places, "entity_id").groupBy("solution_id", "place_type", "place_id").agg(
        F.count("*").alias("observed_entities"), F.avg("score").alias("mean_percentage"),
        F.min("score").alias("min_percentage"), F.max("score").alias("max_percentage"))
    names = entities.select(F.col("_id").alias("place_id"), F.col("metaInformation.name").alias("place_name"))
    return cards.join(names, "place_id", "left").select(
        "solution_id", "place_type", "place_id", "place_name", "observed_entities", "mean_percentage", "min_percentage", "max_percentage")


def _counting_answers(answers: Column) -> Column:
    """``struct<qid, value>`` of each question with an answer; the last answer of a question counts."""
    pairs = F.filter(F.transform(F.map_values(answers), lambda a: F.struct(a["qid"].alias("qid"), a["value"].alias("value"))),
                     lambda a: a["qid"].isNotNull() & a["value"].isNotNull() & ~a["value"].isin("null", '""'))
    return F.filter(pairs, lambda a, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda later: later["qid"] == a["qid"]))


def copied_answer_check(spark: SparkSession, base: str) -> DataFrame:
    """Completed observations compared with the observer's previous one for the solution at another entity.

    Neighbours are found on ids and dates alone; answers are joined to the pairs afterwards.
    """
    subs = current_completed(spark, base, "observation_submissions", "createdBy", "solutionId", "entityId") \
        .where("createdBy is not null and solutionId is not null and entityId is not null")
    pairs = (with_previous(subs, ["createdBy", "solutionId"], "completedDate", "_id", "entityId").where("before.entityId != entityId")
             .select(F.col("_id").alias("submission_id"), F.col("before._id").alias("previous_submission_id"),
                     F.col("createdBy").alias("created_by"), F.col("solutionId").alias("solution_id")))
    given = current_completed(spark, base, "observation_submissions", "answers").select(
        "_id", F.coalesce(_counting_answers(F.col("answers")), F.array().cast("array<struct<qid:string,value:string>>")).alias("answers"))
    own, previous = given.toDF("submission_id", "own"), given.toDF("previous_submission_id", "previous")
    shared = F.size(F.array_intersect(F.col("own.qid"), F.col("previous.qid"))).cast("bigint")
    same = F.size(F.array_intersect("own", "previous")).cast("bigint")
    return (pairs.join(own, "submission_id").join(previous, "previous_submission_id")
            .select("submission_id", "previous_submission_id", "created_by", "solution_id",
                    shared.alias("shared_questions"), same.alias("identical_answers"))
            .withColumn("identical_share", F.expr("identical_answers / nullif(shared_questions, 0)")))


def observer_travel_check(spark: SparkSession, base: str) -> DataFrame:
    """How fast observers would have had to travel from the entity that they observed before.

    Neighbours are found on ids and dates alone. Both entities need a location on Earth.
    """
    subs = current_completed(spark, base, "observation_submissions", "createdBy", "entityId") \
        .where("createdBy is not null and entityId is not null")
    pairs = with_previous(subs, ["createdBy"], "completedDate", "_id", "entityId").where("before.entityId != entityId")
    places = read_table(spark, base, "entities").select("_id", parse_gps(F.col("metaInformation.gpsLocation")).alias("at")) \
        .where("at.lat between -90 and 90")
    here, there = places.toDF("entityId", "here"), places.toDF("_from", "there")
    hours = (F.unix_micros("completedDate") - F.unix_micros("before.completedDate")) / 3_600_000_000
    distance = ellipsoid_distance_m(F.col("there.lat"), F.col("there.lon"), F.col("here.lat"), F.col("here.lon")) / 1000
    found = pairs.withColumn("_from", F.col("before.entityId")).join(here, "entityId").join(there, "_from").select(
        F.col("_id").alias("submission_id"), F.col("before._id").alias("previous_submission_id"),
        F.col("createdBy").alias("created_by"), distance.alias("distance_km"), hours.alias("hours_between"))
    return found.withColumn("speed_kmh", F.expr("distance_km / nullif(hours_between, 0)"))


def observation_project_followup(spark: SparkSession, base: str) -> DataFrame:
    """Per solution, how many completed observations are followed by an improvement project of the observer.

    A project follows the last observation that its user completed before it was created. Both are
    put in order within a day, and each day starts from the last observation of the days before, so
    the events of a very busy account are spread over many tasks.
    """
    done = current_completed(spark, base, "observation_submissions", "createdBy", "solutionId")
    observation = F.struct("completedDate", "_id", "solutionId")
    projects = current(spark, base, "projects", "userId", "createdAt", "status", "isDeleted") \
        .where("not coalesce(isDeleted, false) and createdAt is not null")
    project = F.struct("_id", F.col("createdAt").alias("created"), (
        F.regexp_replace(F.lower("status"), r"\s", "") == "completed").alias("completed"))
    events = done.select(F.col("createdBy").alias("user"), F.col("completedDate").alias("at"), observation.alias("observation")) \
        .unionByName(projects.select(F.col("userId").alias("user"), F.col("createdAt").alias("at"), project.alias("project")),
                     allowMissingColumns=True).where("user is not null").withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user", "day").agg(F.max("observation").alias("last")).select(
        "user", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    # At one instant observations come first, by id, then projects.
    within = Window.partitionBy("user", "day").orderBy("at", F.col("project").isNotNull(), "observation._id")
    followed = events.withColumn("today", F.last("observation", ignorenulls=True).over(within)).where("project is not null") \
        .join(days, ["user", "day"]).withColumn("observation", F.coalesce("today", "before")).where("observation is not null")
    wait = (F.unix_micros("project.created") - F.unix_micros("observation.completedDate")) / 86_400_000_000
    # Projects are counted per observation first, so observations need no distinct count.
    followed = followed.groupBy("observation").agg(F.count("*").alias("n"), F.count_if("project.completed").alias("completed"), F.sum(wait).alias("days"))
    counts = followed.groupBy(F.col("observation.solutionId").alias("_solution")).agg(
        F.count("*").alias("followed"), F.sum("n").alias("projects"), F.sum("completed").alias("completed"), F.sum("days").alias("days"))
    names = read_table(spark, base, "solutions").select(F.col("_id").alias("solution_id"), F.col("name").alias("solution_name"))
    every = done.groupBy(F.col("solutionId").alias("solution_id")).agg(F.count("*").alias("observations"))
    return every.join(counts, F.col("solution_id").eqNullSafe(F.col("_solution")), "left").join(names, "solution_id", "left").select(
        "solution_id", "solution_name", "observations", F.coalesce("followed", F.lit(0)).alias("observations_followed"),
        F.coalesce("projects", F.lit(0)).alias("projects"), F.coalesce("completed", F.lit(0)).alias("projects_completed"),
        (F.col("days") / F.col("projects")).alias("mean_days_to_project"))


# Equivalent SQL (DuckDB, over the landed tables as views) stating what the jobs return.

_CURRENT = """cur AS (
  SELECT * FROM observation_submissions QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), done AS (SELECT * FROM cur WHERE completedDate IS NOT NULL)"""

SCHOOL_DOMAIN_PROGRESS_SQL = f"""
WITH {_CURRENT}, roots AS (
  SELECT DISTINCT _id AS sid, t.externalId AS domain FROM (SELECT _id, unnest(themes) AS t FROM solutions)
), r AS (
  SELECT d.*, domain, list_filter(themes, lambda t: t.externalId = domain)[-1] AS hit
  FROM done d JOIN roots ON solutionId = sid WHERE entityId IS NOT NULL
), n AS (
  SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY entityId, solutionId, domain) AS n
  FROM r WHERE hit.scoreAchieved IS NOT NULL WINDOW w AS (PARTITION BY entityId, solutionId, domain ORDER BY completedDate, _id)
)
SELECT a.entityId AS entity_id, a.solutionId AS solution_id, a.domain AS domain_external_id, a.n AS submissions,
       a.completedDate AS first_completed, b.completedDate AS last_completed,
       a.hit.pointsBasedLevel AS first_level, b.hit.pointsBasedLevel AS last_level,
       a.hit.scoreAchieved AS first_score, b.hit.scoreAchieved AS last_score,
       b.hit.scoreAchieved - a.hit.scoreAchieved AS score_change
FROM n a JOIN n b ON a.entityId = b.entityId AND a.solutionId = b.solutionId AND a.domain = b.domain
WHERE a.k = 1 AND b.k = b.n AND a.n > 1
"""

PLACE_SCORECARD_SQL = f"""
WITH {_CURRENT}, latest AS (
  SELECT solutionId, entityId, pointsBasedPercentageScore AS score FROM done
  WHERE entityId IS NOT NULL AND pointsBasedPercentageScore IS NOT NULL
    AND solutionId IN (SELECT _id FROM solutions WHERE scoringSystem = 'pointsBasedScoring')
  QUALIFY row_number() OVER (PARTITION BY solutionId, entityId ORDER BY completedDate DESC, _id DESC) = 1
), near AS (
  SELECT _id AS entityId, 0 AS pos, entityType AS type, _id AS place FROM entities
  UNION ALL SELECT _id, pos, r.entityType, r._id
  FROM (SELECT _id, unnest(relatedEntities) AS r, unnest(range(1, len(relatedEntities) + 1)) AS pos FROM entities)
), places AS (
  SELECT * FROM near WHERE type IN ('state', 'district', 'block', 'cluster', 'school')
  QUALIFY row_number() OVER (PARTITION BY entityId, type ORDER BY pos DESC) = 1
)
SELECT solutionId AS solution_id, type AS place_type, place AS place_id, any_value(e.metaInformation.name) AS place_name,
       count(*) AS observed_entities, avg(score) AS mean_percentage, min(score) AS min_percentage, max(score) AS max_percentage
FROM latest JOIN places USING (entityId) LEFT JOIN entities e ON e._id = place
WHERE place IS NOT NULL GROUP BY 1, 2, 3
"""

COPIED_ANSWER_CHECK_SQL = f"""
WITH {_CURRENT}, p AS (
  SELECT _id, createdBy, solutionId, entityId, lag(_id) OVER w AS prev, lag(entityId) OVER w AS prev_entity FROM done
  WHERE createdBy IS NOT NULL AND solutionId IS NOT NULL AND entityId IS NOT NULL
  WINDOW w AS (PARTITION BY createdBy, solutionId ORDER BY completedDate, _id)
), a AS (
  SELECT _id, v.qid AS qid, v.value AS value
  FROM (SELECT _id, unnest(map_values(answers)) AS v, unnest(range(len(map_values(answers)))) AS pos FROM done)
  WHERE v.qid IS NOT NULL AND v.value IS NOT NULL AND v.value NOT IN ('null', '""')
  QUALIFY row_number() OVER (PARTITION BY _id, v.qid ORDER BY pos DESC) = 1
), s AS (
  SELECT p._id, count(*) AS shared, count(*) FILTER (x.value = y.value) AS same
  FROM p JOIN a x ON x._id = p._id JOIN a y ON y._id = p.prev AND y.qid = x.qid GROUP BY 1
)
SELECT p._id AS submission_id, prev AS previous_submission_id, createdBy AS created_by, solutionId AS solution_id,
       coalesce(shared, 0) AS shared_questions, coalesce(same, 0) AS identical_answers, same / shared AS identical_share
FROM p LEFT JOIN s ON s._id = p._id WHERE prev_entity <> entityId
"""

OBSERVATION_PROJECT_FOLLOWUP_SQL = f"""
WITH {_CURRENT}, p AS (
  SELECT *, lower(regexp_replace(status, '\\s', '', 'g')) = 'completed' AS ended
  FROM (SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1)
  WHERE isDeleted IS NOT TRUE
), f AS (
  SELECT p._id, p.ended, d._id AS observation, d.solutionId, epoch_us(p.createdAt) - epoch_us(d.completedDate) AS wait
  FROM p JOIN done d ON d.createdBy = p.userId AND d.completedDate <= p.createdAt
  QUALIFY row_number() OVER (PARTITION BY p._id ORDER BY d.completedDate DESC, d._id DESC) = 1
), g AS (
  SELECT solutionId, count(DISTINCT observation) AS followed, count(*) AS n, count(*) FILTER (ended) AS ended, avg(wait) / 86400000000 AS days
  FROM f GROUP BY solutionId
), e AS (SELECT solutionId, count(*) AS observations FROM done GROUP BY solutionId)
SELECT e.solutionId AS solution_id, s.name AS solution_name, e.observations, coalesce(g.followed, 0) AS observations_followed,
       coalesce(g.n, 0) AS projects, coalesce(g.ended, 0) AS projects_completed, g.days AS mean_days_to_project
FROM e LEFT JOIN g ON g.solutionId IS NOT DISTINCT FROM e.solutionId LEFT JOIN solutions s ON s._id = e.solutionId
"""
