"""Readers for the landed tables.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder of parts) and is
read with its declared schema. Document tables land once per version; most jobs
want the current version of each document, see :func:`current`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldfacts.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a landed table's files, whether it is one file or a folder.

    A file source needs a folder or a glob; a one-character class turns the table path into a
    glob that matches exactly that path.
    """
    path, ext = table_path(base, name), ".parquet"
    stem = path[:-len(ext)]
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{stem[:-1]}[{stem[-1]}]{ext}")


def latest_versions(df: DataFrame, key: str = "_id", order: str = "updatedAt") -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``order``.

    Rows equal in key and order are copies, so any of them may stand for the
    version. Written as ``row_number() == 1`` so that Spark inserts a partial
    group limit before the shuffle: each map task already drops superseded
    versions it sees, and only candidates cross the network. Callers select the
    columns they need first; the window prunes the rest from the scan.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Current version of each document of a document table, limited to ``columns``."""
    df = read_table(spark, base, name)
    if columns:
        keep = list(dict.fromkeys(["_id", "updatedAt", *columns]))
        df = df.select(*keep)
    return latest_versions(df)


def current_completed(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Current versions that carry a completion date.

    The filter runs after the version pick: a document whose latest version lost
    its completion date is not completed.
    """
    return current(spark, base, name, "completedDate", *columns).where(
        F.col("completedDate").isNotNull())


def current_completed_submissions(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Current completed observation and survey submissions together, with ``kind``."""
    obs = current_completed(spark, base, "observation_submissions", *columns) \
        .withColumn("kind", F.lit("observation"))
    sur = current_completed(spark, base, "survey_submissions", *columns) \
        .withColumn("kind", F.lit("survey"))
    return obs.unionByName(sur)


def profiles(spark: SparkSession, base: str) -> DataFrame:
    """User profiles that exist: an empty profile map means no such user."""
    return read_table(spark, base, "user_profiles").where(F.size("profile") > 0)


def user_index(spark: SparkSession, base: str, documents: DataFrame | None = None) -> DataFrame:
    """User documents of the exported search index (hits of type ``_doc``).

    With ``documents``, only users who created one of them, so that later steps expand no others.
    """
    users = read_table(spark, base, "user_roles").where(F.col("_type") == "_doc")
    if documents is None:
        return users
    creators = documents.select(F.col("createdBy").alias("_creator")).distinct()
    return users.join(creators, F.col("_source.data.userId") == F.col("_creator"), "left_semi")
