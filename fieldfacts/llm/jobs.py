"""The operators applied to whole tables, each as ``job(spark, base) -> DataFrame``.

``base`` is the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfacts.llm import warc
from fieldfacts.llm.compression import compression_verdicts, learn_limits
from fieldfacts.llm.decontamination import find_benchmark_items
from fieldfacts.llm.filter_audit import audit_filters, text_failures
from fieldfacts.llm.language import identify_languages, learn_languages
from fieldfacts.llm.mixing import mix_sources
from fieldfacts.llm.rule_ensemble import learn_quality, score_quality
from fieldfacts.llm.sharding import shuffle_to_shards
from fieldfacts.llm.simhash import near_duplicates
from fieldfacts.llm.substrings import remove_repeated_passages
from fieldfacts.llm.toxicity import learn_toxicity, score_toxicity
from fieldfacts.llm.urls import judge_urls
from fieldfacts.session import run_dir

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur twice, as counts and a digest."""
    return remove_repeated_passages(_table(spark, base, "documents"), window=35).drop("kept")


def compression_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict of every document from its word counts and compression ratios, with limits learned from good ones."""
    docs = _table(spark, base, "documents")
    return compression_verdicts(docs, **learn_limits(docs, _table(spark, base, "labels")))


def web_captures(spark: SparkSession, base: str) -> DataFrame:
    """Pages written to web archives and read back, one row per capture with its nested records."""
    folder = run_dir(spark, "web_captures")
    warc.write_captures(warc.with_duplicates(_table(spark, base, "pages")), folder)
    captures = warc.assemble_transactions(warc.read_records(spark, folder, payloads=False))
    page = r"<urn:capture:page:(-?\d+):"
    return captures.select(
        F.regexp_extract("capture_id", page, 1).try_cast("bigint").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", page, 1).try_cast("bigint").alias("refers_to"), "response.target_uri",
        F.struct("response", "request", "metadata").alias("capture"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The allow or block rule that decides on every page's address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, base, "pages").select("page_id", "url"), rules).drop("url")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, base, "documents"), _fold(4) == 2
    samples = learn_languages(docs.where(~held_out))
    return identify_languages(docs, samples, keep=("doc_id", held_out.alias("held_out")))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, base, "documents"), shingle=3, distance=3)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every document's places in a mixture of the sources by smoothed size."""
    return mix_sources(_table(spark, base, "documents").select("doc_id", "source"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_items(_table(spark, base, "documents"), _table(spark, base, "benchmark")).drop("text_hash")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, held_out = _table(spark, base, "documents"), _fold(3) == 1
    model = learn_toxicity(docs, _table(spark, base, "labels").where(~held_out))
    return score_toxicity(docs, model, keep=("doc_id", held_out.alias("held_out")))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and place after a uniform shuffle into 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_to_shards(sized, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_effects(spark: SparkSession, base: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    return audit_filters(text_failures(_table(spark, base, "documents"), _table(spark, base, "labels")))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _table(spark, base, "documents"), _fold(5) == 0
    model = learn_quality(docs, _table(spark, base, "labels").where(~held_out))
    return score_quality(docs, model, keep=("doc_id", held_out.alias("held_out")))
