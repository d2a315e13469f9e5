"""Lookup tables derived from catalogs, users and places.

Fact jobs join these by key. Building them as tables once replaces walking the
nested documents for every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfacts.operators.catalog import (question_section_rows, question_sequence_rows,
                                          theme_criteria_rows)
from fieldfacts.operators.places import (place_hierarchy, telemetry_rows, user_role_entities)
from fieldfacts.sources.tables import profiles, read_table, user_index

# Profile keys copied into the fixed user columns, as (column, profile key).
PROFILE_COLUMNS = [
    ("school_id", "school"), ("school_externalId", "schooludisecode"),
    ("school_name", "schoolname"), ("role_title", "usersubtype"), ("state_name", "state"),
    ("district_name", "district"), ("block_name", "block"), ("cluster_name", "cluster"),
    ("channel", "rootorgid"), ("organisation_name", "orgname"),
]


def profile_columns(profile_rows: DataFrame) -> DataFrame:
    """Fixed user columns from profile maps; a missing key reads as ''."""
    return profile_rows.select(
        "user_id", *[F.coalesce(F.col("profile").getItem(k), F.lit("")).alias(c)
                     for c, k in PROFILE_COLUMNS])


def user_profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """One row per existing user with place and organisation columns from the profile."""
    return profile_columns(profiles(spark, base))


def question_sections(spark: SparkSession, base: str) -> DataFrame:
    """Evidence method and section of each question within its criterion."""
    return question_section_rows(read_table(spark, base, "criteria_questions"))


def question_sequence_positions(spark: SparkSession, base: str) -> DataFrame:
    """First 1-based position of each question in its solution's ordering."""
    return question_sequence_rows(read_table(spark, base, "solutions"))


def theme_criteria_map(spark: SparkSession, base: str) -> DataFrame:
    """Each solution's theme tree flattened to one row per criterion."""
    return theme_criteria_rows(spark, read_table(spark, base, "solutions"))


def theme_depth_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per solution and root domain: criteria count, greatest depth, distinct parents."""
    rows = theme_criteria_map(spark, base)
    return rows.groupBy("solution_id", "domain_external_id").agg(
        F.max_by("domain_name", F.struct("depth", "domain_name")).alias("domain_name"),
        F.count(F.lit(1)).alias("criteria"),
        F.max("depth").cast("int").alias("max_depth"),
        F.countDistinct("parent_external_id").alias("parents"))


def entity_telemetry_rows(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry place maps of each entity as rows with fixed place columns."""
    return telemetry_rows(read_table(spark, base, "entities"))


def entity_place_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Each entity with id, name and external id of its state, district, block, cluster, school."""
    return place_hierarchy(read_table(spark, base, "entities"))


def user_role_places(spark: SparkSession, base: str) -> DataFrame:
    """Users' roles expanded to entities and their telemetry place names (distinct rows)."""
    ure = user_role_entities(user_index(spark, base))
    roles = read_table(spark, base, "roles").select(F.col("_id").alias("_rid"),
                                                    F.col("title").alias("role_title"))
    tele = telemetry_rows(read_table(spark, base, "entities").select("_id", "telemetry_entities"))
    rows = (ure.join(roles, ure["role_id"] == roles["_rid"], "inner")
               .join(tele.withColumnRenamed("entity_id", "_eid"), F.col("entity_id") == F.col("_eid"), "inner"))
    return rows.select("user_id", "role_id", "role_code", "role_title", "entity_id",
                       "state_name", "district_name", "block_name", "cluster_name",
                       "school_name").distinct()


def role_place_rows(user_idx: DataFrame, roles: DataFrame, entities: DataFrame) -> DataFrame:
    """Each user's role entities resolved to place names (see ``role_place_resolution``)."""
    ure = user_role_entities(user_idx)
    r = roles.select(F.col("_id").alias("_rid"), F.col("title").alias("role_title"))
    places = place_hierarchy(entities).select(
        F.col("entity_id").alias("_eid"),
        F.col("stateName").alias("user_stateName"), F.col("districtName").alias("user_districtName"),
        F.col("blockName").alias("user_blockName"), F.col("clusterName").alias("user_clusterName"),
        F.col("schoolName").alias("user_schoolName"), F.col("school").alias("user_schoolId"),
        F.col("schoolExternalId").alias("user_schoolUDISE_code"))
    rows = (ure.join(r, ure["role_id"] == r["_rid"], "left")
               .join(places, F.col("entity_id") == F.col("_eid"), "left"))
    return rows.select("user_id", "role_title", "entity_id", "user_stateName", "user_districtName",
                       "user_blockName", "user_clusterName", "user_schoolName", "user_schoolId",
                       "user_schoolUDISE_code").distinct()


def role_place_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Each user's role entities resolved to place names, as answer facts label roles."""
    return role_place_rows(user_index(spark, base), read_table(spark, base, "roles"),
                           read_table(spark, base, "entities"))


# Equivalent SQL (DuckDB, over the landed tables as views) stating what the jobs
# above return; the tests compare each job with its statement.

USER_PROFILE_COLUMNS_SQL = """
SELECT user_id, coalesce(profile['school'], '') AS school_id,
       coalesce(profile['schooludisecode'], '') AS school_externalId,
       coalesce(profile['schoolname'], '') AS school_name, coalesce(profile['usersubtype'], '') AS role_title,
       coalesce(profile['state'], '') AS state_name, coalesce(profile['district'], '') AS district_name,
       coalesce(profile['block'], '') AS block_name, coalesce(profile['cluster'], '') AS cluster_name,
       coalesce(profile['rootorgid'], '') AS channel, coalesce(profile['orgname'], '') AS organisation_name
FROM user_profiles WHERE cardinality(profile) > 0
"""

ENTITY_TELEMETRY_ROWS_SQL = """
WITH e AS (SELECT _id, telemetry_entities AS t, unnest(range(1, len(telemetry_entities) + 1)) AS pos
           FROM entities WHERE len(telemetry_entities) > 0)
SELECT _id AS entity_id, CAST(pos AS INTEGER) AS position,
       t[pos]['state_name'] AS state_name, t[pos]['district_name'] AS district_name,
       t[pos]['block_name'] AS block_name, t[pos]['cluster_name'] AS cluster_name,
       t[pos]['school_name'] AS school_name, t[pos]['school_id'] AS school_id,
       t[pos]['school_externalId'] AS school_externalId
FROM e
"""

ENTITY_PLACE_HIERARCHY_SQL = """
WITH c AS (
  SELECT _id, entityType,
         list_concat([{'id': _id, 'type': entityType, 'name': metaInformation.name,
                       'ext': metaInformation.externalId}],
                     coalesce(list_transform(relatedEntities, lambda r: {'id': r._id, 'type': r.entityType,
                       'name': r.metaInformation.name, 'ext': r.metaInformation.externalId}), [])) AS cands
  FROM entities
), p AS (
  SELECT _id, entityType,
         list_filter(cands, lambda x: x.type = 'state')[-1] AS st,
         list_filter(cands, lambda x: x.type = 'district')[-1] AS di,
         list_filter(cands, lambda x: x.type = 'block')[-1] AS bl,
         list_filter(cands, lambda x: x.type = 'cluster')[-1] AS cl,
         list_filter(cands, lambda x: x.type = 'school')[-1] AS sc
  FROM c
)
SELECT _id AS entity_id, entityType,
       st.id AS state, st.name AS stateName, st.ext AS stateExternalId,
       di.id AS district, di.name AS districtName, di.ext AS districtExternalId,
       bl.id AS block, bl.name AS blockName, bl.ext AS blockExternalId,
       cl.id AS cluster, cl.name AS clusterName, cl.ext AS clusterExternalId,
       sc.id AS school, sc.name AS schoolName, sc.ext AS schoolExternalId
FROM p
"""

QUESTION_SEQUENCE_POSITIONS_SQL = """
WITH e AS (SELECT _id, unnest(map_entries(questionSequenceByEcm)) AS e FROM solutions
           WHERE questionSequenceByEcm IS NOT NULL),
s AS (SELECT _id, e.key AS ecm, unnest(map_entries(e.value)) AS s FROM e),
q AS (SELECT _id, ecm, s.key AS section, s.value AS ids, unnest(range(1, len(s.value) + 1)) AS pos FROM s)
SELECT _id AS solution_id, ecm, section, ids[pos] AS question_external_id, CAST(min(pos) AS INTEGER) AS position
FROM q WHERE ids[pos] IS NOT NULL GROUP BY _id, ecm, section, ids[pos]
"""

QUESTION_SECTIONS_SQL = """
WITH e AS (SELECT _id, externalId, name, description, evidences AS ev,
                  unnest(range(1, len(evidences) + 1)) AS ep FROM criteria_questions),
s AS (SELECT *, unnest(range(1, len(ev[ep].sections) + 1)) AS sp FROM e),
q AS (SELECT *, unnest(range(1, len(ev[ep].sections[sp].questions) + 1)) AS qp FROM s),
c AS (SELECT _id AS criteria_id, ev[ep].sections[sp].questions[qp]._id AS question_id, ev[ep].code AS ecm,
             ev[ep].sections[sp].code AS section, externalId AS criteriaExternalId, name AS criteriaName,
             description AS criteriaDescription, ep, sp, qp FROM q)
SELECT criteria_id, question_id, ecm, section, criteriaExternalId, criteriaName, criteriaDescription
FROM c QUALIFY row_number() OVER (PARTITION BY criteria_id, question_id ORDER BY ep DESC, sp DESC, qp DESC) = 1
"""

USER_ROLE_PLACES_SQL = """
WITH r AS (SELECT _source.data.userId AS user_id, unnest(_source.data.roles) AS r
           FROM user_roles WHERE _type = '_doc'),
re AS (SELECT user_id, r.roleId AS role_id, r.code AS role_code, unnest(r.entities) AS entity_id FROM r),
t AS (SELECT _id, unnest(telemetry_entities) AS m FROM entities)
SELECT DISTINCT re.user_id, re.role_id, re.role_code, ro.title AS role_title, re.entity_id,
       t.m['state_name'] AS state_name, t.m['district_name'] AS district_name, t.m['block_name'] AS block_name,
       t.m['cluster_name'] AS cluster_name, t.m['school_name'] AS school_name
FROM re JOIN roles ro ON ro._id = re.role_id JOIN t ON t._id = re.entity_id
"""

ROLE_PLACE_RESOLUTION_SQL = """
WITH r AS (SELECT _source.data.userId AS user_id, unnest(_source.data.roles) AS r
           FROM user_roles WHERE _type = '_doc'),
re AS (SELECT user_id, r.roleId AS role_id, unnest(r.entities) AS entity_id FROM r),
c AS (
  SELECT _id,
         list_concat([{'id': _id, 'type': entityType, 'name': metaInformation.name,
                       'ext': metaInformation.externalId}],
                     coalesce(list_transform(relatedEntities, lambda x: {'id': x._id, 'type': x.entityType,
                       'name': x.metaInformation.name, 'ext': x.metaInformation.externalId}), [])) AS cands
  FROM entities
)
SELECT DISTINCT re.user_id, ro.title AS role_title, re.entity_id,
       list_filter(c.cands, lambda x: x.type = 'state')[-1].name AS user_stateName,
       list_filter(c.cands, lambda x: x.type = 'district')[-1].name AS user_districtName,
       list_filter(c.cands, lambda x: x.type = 'block')[-1].name AS user_blockName,
       list_filter(c.cands, lambda x: x.type = 'cluster')[-1].name AS user_clusterName,
       list_filter(c.cands, lambda x: x.type = 'school')[-1].name AS user_schoolName,
       list_filter(c.cands, lambda x: x.type = 'school')[-1].id AS user_schoolId,
       list_filter(c.cands, lambda x: x.type = 'school')[-1].ext AS user_schoolUDISE_code
FROM re LEFT JOIN roles ro ON ro._id = re.role_id LEFT JOIN c ON c._id = re.entity_id
"""

THEME_CRITERIA_MAP_SQL = """
WITH RECURSIVE nodes(solution_id, domain_name, domain_external_id, path, depth, name, ext, children, criteria) AS (
  SELECT _id, t.name, t.externalId, [pos], 1, t.name, t.externalId,
         CASE WHEN t.children IS NULL THEN NULL WHEN json_valid(t.children) THEN t.children::JSON
              ELSE '[]'::JSON END,
         to_json(t.criteria)
  FROM (SELECT _id, themes AS th, unnest(range(1, len(themes) + 1)) AS pos FROM solutions
        WHERE themes IS NOT NULL) x, LATERAL (SELECT x.th[x.pos] AS t)
  UNION ALL
  SELECT n.solution_id, n.domain_name, n.domain_external_id, list_append(n.path, k.i), n.depth + 1,
         json_extract_string(n.children, '$[' || (k.i - 1) || '].name'),
         json_extract_string(n.children, '$[' || (k.i - 1) || '].externalId'),
         CASE WHEN coalesce(json_type(n.children, '$[' || (k.i - 1) || '].children'), 'NULL') = 'NULL' THEN NULL
              ELSE json_extract(n.children, '$[' || (k.i - 1) || '].children') END,
         json_extract(n.children, '$[' || (k.i - 1) || '].criteria')
  FROM nodes n, LATERAL (SELECT unnest(range(1, CAST(json_array_length(n.children) AS BIGINT) + 1)) AS i) k
  WHERE n.children IS NOT NULL AND json_type(n.children) = 'ARRAY'
), leaves AS (
  SELECT n.*, k.j AS cpos,
         json_extract_string(n.criteria, '$[' || (k.j - 1) || '].criteriaId') AS criteria_id
  FROM nodes n, LATERAL (SELECT unnest(range(1, CAST(json_array_length(n.criteria) AS BIGINT) + 1)) AS j) k
  WHERE n.children IS NULL AND n.criteria IS NOT NULL AND json_type(n.criteria) = 'ARRAY'
)
SELECT solution_id, criteria_id, domain_name, domain_external_id, name AS parent_name,
       ext AS parent_external_id, CAST(depth AS INTEGER) AS depth
FROM leaves WHERE criteria_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY solution_id, criteria_id ORDER BY list_append(path, cpos) DESC) = 1
"""

THEME_DEPTH_PROFILE_SQL = """
WITH m AS (""" + THEME_CRITERIA_MAP_SQL + """)
SELECT solution_id, domain_external_id, arg_max(domain_name, (depth, domain_name)) AS domain_name,
       count(*) AS criteria,
       CAST(max(depth) AS INTEGER) AS max_depth, count(DISTINCT parent_external_id) AS parents
FROM m GROUP BY solution_id, domain_external_id
"""
