"""Places: entity hierarchies, telemetry place names and user role places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Place types pivoted into columns, from the widest to the narrowest.
PLACE_TYPES = ["state", "district", "block", "cluster", "school"]

# Keys of a telemetry place map copied into fixed columns.
TELEMETRY_KEYS = ["state_name", "district_name", "block_name", "cluster_name", "school_name",
                  "school_id", "school_externalId"]


def last_related(related: Column, entity_type: str) -> Column:
    """The last related entity of the given type; NULL when there is none."""
    return F.try_element_at(F.filter(related, lambda e: e.getField("entityType") == entity_type),
                            F.lit(-1))


def district_of_entity(entities: DataFrame) -> DataFrame:
    """``(entity_id, district_id)``: the _id of each entity's last related district."""
    return entities.select(F.col("_id").alias("entity_id"),
                           last_related(F.col("relatedEntities"), "district").getField("_id")
                           .alias("district_id"))


def place_hierarchy(entities: DataFrame) -> DataFrame:
    """One row per entity with id, name and external id for each place type.

    Candidates are the entity itself followed by its related entities; for each
    type the last candidate of that type wins. Empty types never match.
    """
    me = F.struct(F.col("_id").alias("_id"), F.col("entityType").alias("entityType"),
                  F.col("metaInformation.name").alias("name"),
                  F.col("metaInformation.externalId").alias("externalId"))
    rel = F.transform(F.coalesce(F.col("relatedEntities"), F.array()), lambda r: F.struct(
        r.getField("_id").alias("_id"), r.getField("entityType").alias("entityType"),
        r.getField("metaInformation").getField("name").alias("name"),
        r.getField("metaInformation").getField("externalId").alias("externalId")))
    df = entities.select(F.col("_id").alias("entity_id"), "entityType",
                         F.concat(F.array(me), rel).alias("_cands"))
    cols = []
    for t in PLACE_TYPES:
        pick = F.try_element_at(F.filter("_cands", lambda c: c.getField("entityType") == t), F.lit(-1))
        cols += [pick.getField("_id").alias(t), pick.getField("name").alias(f"{t}Name"),
                 pick.getField("externalId").alias(f"{t}ExternalId")]
    return df.select("entity_id", "entityType", *cols)


def telemetry_rows(entities: DataFrame) -> DataFrame:
    """One row per telemetry place map of each entity, with fixed place columns."""
    rows = entities.select(F.col("_id").alias("entity_id"),
                           F.posexplode("telemetry_entities").alias("pos", "m"))
    return rows.select("entity_id", (F.col("pos") + 1).cast("int").alias("position"),
                       *[F.col("m").getItem(k).alias(k) for k in TELEMETRY_KEYS])


def user_role_entities(user_index: DataFrame) -> DataFrame:
    """``(user_id, role_id, role_code, entity_id)`` per user, role and listed entity."""
    roles = user_index.select(F.col("_source.data.userId").alias("user_id"),
                              F.explode("_source.data.roles").alias("role"))
    return roles.select("user_id", F.col("role.roleId").alias("role_id"),
                        F.col("role.code").alias("role_code"),
                        F.explode("role.entities").alias("entity_id"))
