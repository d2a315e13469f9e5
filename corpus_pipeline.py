"""Documents prepared for training: filtered, deduplicated, decontaminated, mixed and sharded.

Every stage takes the documents that the one before kept and is written to the shared
folder before the next begins, so a lost executor repeats the tasks of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldfacts.llm.compression import keep_compressible, learn_limits
from fieldfacts.llm.decontamination import drop_contaminated
from fieldfacts.llm.mixing import mix_sources
from fieldfacts.llm.sharding import shuffle_to_shards
from fieldfacts.llm.simhash import keep_one_per_group
from fieldfacts.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words, few repeats and the compression ratio of good texts."""
    return keep_compressible(docs, **learn_limits(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return keep_one_per_group(docs, shingle=3, distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixture order; sources below their target weight come again until the largest is used up.

    ``mix_epoch`` counts how often a document has come before.
    """
    return mix_sources(docs).orderBy("mix_position").select(*docs.columns, "mix_epoch")


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their training shard and place in it."""
    # One document of each group is left, so its repeats differ in their epoch and no two rows are equal.
    return shuffle_to_shards(docs, shards=24, identity=tuple(docs.columns)).drop("mix_epoch")


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return what the last one wrote."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
