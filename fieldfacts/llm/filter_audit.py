"""What each of several filters removes, in every order that they can be applied in.

Documents are first counted by the set of filters that they fail. For every coalition of
filters these counts tell how many documents it removes, and all else follows from these
numbers: what a filter removes at some step is the difference between two coalitions, and its
Shapley value, the mean over all orders, is the difference between two Hart-Mas-Colell
potentials. So the work on documents does not grow with the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by source and by the text filters that they fail.

    Returns rows of ``part`` (the source), the booleans ``A`` to ``E`` and the counts ``documents``,
    ``good`` and ``toxic``. ``A``: under 50 words. ``B``: under 65 distinct words in 100. ``C``: over 5
    capital letters A to Z in 100 characters. ``D``: one of ``#$%&*|``. ``E``: a document with a smaller
    id has the same text.

    A null text counts as empty, a null source as the empty one, a null id as greater than all
    others. Rows that repeat an id and its text are copies of one document and none of them fails
    ``E`` for the others. Only labels of 1 count; a document with several labels has all of them.
    Further columns are ignored. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _BLANKS), "")
    tests = {"A": F.size("words") < 50,
             "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
             "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text"),
             "D": F.col("text").rlike("[#$%&*|]")}
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words")) \
        .select("doc_id", "part", F.sha2("text", 256).alias("digest"), *[test.alias(name) for name, test in tests.items()])
    known = labels.groupBy("doc_id").agg(*[F.max((F.coalesce(column, F.lit(0)) == 1).cast("bigint")).alias(name)
                                           for column, name in (("quality", "good"), ("toxic", "toxic"))])
    counts = ["documents", "good", "toxic"]
    same = ["digest", "part", *tests]
    # Copies of a text are first counted by document, then without it, so no group of copies meets in one task.
    by_document = judged.join(known, "doc_id", "left").groupBy("doc_id", *same).agg(
        F.count(F.lit(1)).alias("documents"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in counts[1:]])
    by_text = by_document.groupBy(*same).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *counts)).alias("first"),
        *[F.sum(c).alias(c) for c in counts])
    # A text now has one row for each source, at most.
    smallest = F.min(F.struct("first.unnamed", "first.doc_id")).over(Window.partitionBy("digest"))
    is_first = F.struct("first.unnamed", "first.doc_id") == smallest
    original = {c: F.when(is_first, F.col(f"first.{c}")).otherwise(0) for c in counts}
    split = F.array(F.struct(F.lit(False).alias("E"), *[original[c].alias(c) for c in counts]),
                    F.struct(F.lit(True).alias("E"), *[(F.col(c) - original[c]).alias(c) for c in counts]))
    return by_text.select("part", *tests, split.alias("split")).select("part", *tests, F.inline("split")) \
                  .where("documents > 0").groupBy("part", *tests, "E").agg(*[F.sum(c).alias(c) for c in counts])


def audit_filters(failures: DataFrame, filters: Sequence[str] = "ABCDE", part: str = "part",
                  marked: Sequence[str] = ("good", "toxic")) -> DataFrame:
    """Effects of ``filters`` in every order, for each value of ``part``.

    ``failures`` has a boolean column for each filter, named by one letter, the number of
    ``documents`` and the number of them with each mark; null counts as not failed. The result has
    one row for each part, ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier), ``unique_fails`` (failing
    its filter alone), ``<mark>_lost`` (marked ones among the removed), and ``shapley``, the removals of
    its filter summed over all orders. There are n! orders, so keep the filters few.
    """
    n, everything = len(filters), (1 << len(filters)) - 1
    failed = sum((F.when(F.col(name), 1 << k).otherwise(0) for k, name in enumerate(filters)), F.lit(0))
    counts = ["documents", *marked]
    # A part has at most 2**n groups.
    groups = failures.groupBy(part, failed.alias("failed")).agg(*[F.sum(c).alias(c) for c in counts])
    parts = groups.groupBy(part).agg(F.collect_list(F.struct("failed", *counts)).alias("groups"))

    def removals(count: str) -> Column:
        """Documents that each coalition of filters removes, by the bits of its members."""
        return F.transform(F.sequence(F.lit(0), F.lit(everything)), lambda members: F.aggregate(
            "groups", F.lit(0).cast("bigint"),
            lambda total, g: total + F.when(g["failed"].bitwiseAND(members) > 0, g[count]).otherwise(0)))

    def potential(done: Column, members: Column) -> Column:
        """A coalition's potential from those of the coalitions without one member.

        It is counted in units of 1 / |members|!, which keeps it whole.
        """
        others = [F.when(members.bitwiseAND(1 << k) > 0, F.get(done, members.bitwiseXOR(F.lit(1 << k)))).otherwise(0) for k in range(n)]
        return F.factorial(F.bit_count(members) - 1) * F.get(F.col("v_documents"), members) + sum(others, F.lit(0))

    parts = parts.select(part, *[removals(c).alias(f"v_{c}") for c in counts],
                         F.aggregate("groups", F.lit(0).cast("bigint"), lambda total, g: total + g["documents"]).alias("all"))
    parts = parts.withColumn("potentials", F.aggregate(
        F.sequence(F.lit(1), F.lit(everything)), F.array(F.lit(0).cast("bigint")),
        lambda done, members: F.array_append(done, potential(done, members))))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = parts.select("*", F.explode(orders).alias("filter_order")) \
                 .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    place = [(F.instr("filter_order", name), 1 << k) for k, name in enumerate(filters)]
    steps = steps.withColumns({
        "before": sum((F.when(at < F.col("step"), bit).otherwise(0) for at, bit in place), F.lit(0)),
        "own": sum((F.when(at == F.col("step"), bit).otherwise(0) for at, bit in place), F.lit(0))})

    def value(column: str, members: Column) -> Column:
        return F.get(F.col(column), members)

    before, own, others = F.col("before"), F.col("own"), everything - F.col("own")
    lost = {c: value(f"v_{c}", before + own) - value(f"v_{c}", before) for c in counts}
    return steps.select(
        part, "filter_order", "step", (F.col("all") - value("v_documents", before + own)).alias("kept"),
        lost["documents"].alias("removed"), (value("v_documents", own) - lost["documents"]).alias("redundant"),
        (value("v_documents", F.lit(everything)) - value("v_documents", others)).alias("unique_fails"),
        *[lost[c].alias(f"{c}_lost") for c in marked],
        (value("potentials", F.lit(everything)) - n * value("potentials", others)).alias("shapley"))
