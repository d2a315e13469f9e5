"""Allow and block rules for page addresses, matched by a sorted sweep.

A host is turned round label by label, so that a rule covers an interval of sorted keys:
everything that begins with the rule. Rules and addresses are sorted together and swept
once; a stack holds the rules whose interval is open, nested ones on top, and the top is
the longest rule that fits. A rule for a host also fits its subdomains, whose paths come
after more labels, so an address is looked up once for each number of labels that rules have.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfacts.session import shared_dir

# Sorts before every character of a path and can't occur in a host.
_END = "/"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _turned(host: str) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def _sweep(opened: dict[int, list[str]]):
    """``opened``: for each partition, the rules whose interval began before its first key, outermost first."""
    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("rule_key", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = list(opened.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            out = []
            for key, is_rule, host, path in zip(*(batch.column(n).to_pylist() for n in ("key", "is_rule", "host", "path"))):
                while stack and not key.startswith(stack[-1]):
                    stack.pop()
                if is_rule:
                    stack.append(key)
                elif stack:
                    out.append((host, path, stack[-1]))
            columns = zip(*out) if out else [[], [], []]
            yield pa.record_batch([pa.array(list(x), pa.string()) for x in columns], schema=schema)
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits an address whose host is the
    rule's or a subdomain of it and whose path starts with the rule's; the longest host and path
    together win, then the longer host. Addresses that no rule fits get a null ``rule`` and the
    verdict ``default``, as do null addresses and those without ``://``, whose host and path are
    empty. Of rules repeated with different verdicts the alphabetically last counts. Columns of
    ``pages`` with a result's name are replaced; repeated rows stay.
    """
    spark = pages.sparkSession
    shared_dir(spark)  # makes sure that checkpoints have a folder
    given = (rules.where("host is not null").groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict"))
             .withColumn("key", F.concat(_turned("host"), F.lit(_END), "path")))
    labels = [r[0] for r in given.select(F.size(F.split("host", r"\.", -1))).distinct().collect()]
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    # Each distinct address is judged once, however many pages have it.
    distinct = judged.select("host", "path").where("host != ''").distinct()
    parts = F.split("host", r"\.", -1)
    ends = F.array(*(F.when(F.size(parts) >= n, F.array_join(F.reverse(F.slice(parts, -n, n)), ".")) for n in labels)) \
        if labels else F.array().cast("array<string>")
    lookups = (distinct.select("host", "path", F.explode(F.array_compact(ends)).alias("end"))
               .select(F.concat("end", F.lit(_END), "path").alias("key"), F.lit(False).alias("is_rule"), "host", "path"))
    # Of equal keys the rule comes first, in the sort and across partitions.
    events = lookups.union(given.select("key", F.lit(True), "host", "path")).withColumn("turn", F.expr("int(not is_rule)"))
    # Written once, so that partitions stay as they are while their first keys are looked at.
    ordered = (events.repartitionByRange("key", "turn", "host").sortWithinPartitions("key", "turn").checkpoint())
    starts = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("start"))
    # A few nested rules for each partition are all that the sweep needs to know of earlier ones.
    prefixes = starts.select("part", "start", F.explode(F.expr("transform(sequence(1, length(start)), n -> left(start, n))")).alias("key"))
    opened: dict[int, list[str]] = {}
    for row in prefixes.join(given, "key").select("part", "key").orderBy("part", F.length("key")).collect():
        opened.setdefault(row.part, []).append(row.key)
    found = ordered.mapInArrow(_sweep(opened), "host string, path string, rule_key string")
    best = (found.groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule_key").alias("length"), F.length(F.substring_index("rule_key", _END, 1)).alias("host"),
                                F.col("rule_key").alias("key"))).alias("best")))
    named = given.select("key", F.concat("host", "path").alias("rule"), "verdict")
    verdicts = best.select("host", "path", F.col("best.key").alias("key")).join(named, "key").drop("key")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (judged.drop("rule", "verdict").join(verdicts, ["host", "path"], "left")
            .select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
