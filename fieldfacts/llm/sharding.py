"""A uniform random shuffle into shards of exact size.

How many rows of each part go to each shard is drawn first, as a matrix whose sums are
fixed: the counts that a shuffle of all rows would give, which follow the multivariate
hypergeometric law. Then each part deals its rows in random order by its line of the
matrix, the rows are exchanged, and each shard is put in random order again. No step needs
all rows in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfacts.llm.numbering import numbered
from fieldfacts.session import shared_dir

# The matrix is drawn for so many groups of parts first, then for the parts of each group.
GROUPS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _uniform(*salt: Column) -> Column:
    """A number from 0 up to 1 that depends on the values of ``salt`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*salt), 11) * F.lit(2.0 ** -53)


def hypergeometric(total: Column, marked: Column, drawn: Column, *salt: Column) -> Column:
    """Draw how many of ``drawn`` rows are ``marked`` ones, out of ``total``; all are bigint.

    Values are visited from the likeliest upwards and then downwards, each with its probability
    relative to the likeliest. A visited value replaces the one held with the share that it has of
    the sum so far, so one pass draws from them all. What lies beyond nine standard deviations is
    below the precision of a double.
    """
    zero, share = F.lit(0).cast("bigint"), marked / F.greatest(total, F.lit(1))
    low, high = F.greatest(zero, drawn + marked - total), F.least(drawn, marked)
    likeliest = F.least(high, F.greatest(low, F.floor((drawn + 1.0) * (marked + 1.0) / (total + 2.0))))
    width = (12 + 9 * F.sqrt(drawn * share * (1 - share))).cast("bigint")
    rest = total - marked - drawn

    def visit(mode: Column) -> Callable[[Column, Column], Column]:
        def step(state: Column, k: Column) -> Column:
            before = F.when(k == mode - 1, 1.0).otherwise(state["p"])
            up = before * (marked - k + 1.0) * (drawn - k + 1.0) / (k * (rest + k.cast("double")))
            down = before * (k + 1.0) * (rest + k + 1.0) / ((marked - k.cast("double")) * (drawn - k))
            return _let(F.when(k == mode, 1.0).when(k > mode, up).otherwise(down), lambda p: F.struct(
                p.alias("p"), (state["sum"] + p).alias("sum"),
                F.when(_uniform(k, *salt) * (state["sum"] + p) < p, k).otherwise(state["held"]).alias("held")))
        return step

    def draw(mode: Column) -> Column:
        above = F.sequence(mode, F.least(high, mode + width))
        below = F.when(mode > low, F.sequence(mode - 1, F.greatest(low, mode - width), F.lit(-1).cast("bigint")))
        start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), mode.alias("held"))
        return F.aggregate(F.concat(above, F.coalesce(below, F.array().cast("array<bigint>"))), start, visit(mode), lambda s: s["held"])

    return _let(likeliest, draw)


def communication_matrix(sizes: Column, room: Column, *salt: Column) -> Column:
    """An array of bigint for each of ``sizes``: how many of its rows go to each shard.

    ``room`` holds the shards' sizes, with the same sum. Lines are drawn one after another
    from the room that is left, and inside a line shard after shard.
    """
    def line(size: Column, number: Column, left: Column) -> Column:
        def shard(state: Column, room_here: Column) -> Column:
            taken = hypergeometric(state["total"], room_here, state["rows"], number, F.size(state["line"]), *salt)
            return _let(taken, lambda x: F.struct((state["total"] - room_here).alias("total"), (state["rows"] - x).alias("rows"),
                                                  F.array_append(state["line"], x).alias("line")))
        total = F.aggregate(left, F.lit(0).cast("bigint"), lambda a, r: a + r)
        start = F.struct(total.alias("total"), size.alias("rows"), F.array().cast("array<bigint>").alias("line"))
        return F.aggregate(left, start, shard, lambda s: s["line"])

    def part(state: Column, size: Column) -> Column:
        return _let(line(size, F.size(state["lines"]), state["left"]), lambda taken: F.struct(
            F.zip_with(state["left"], taken, lambda r, x: r - x).alias("left"),
            F.array_append(state["lines"], taken).alias("lines")))

    start = F.struct(room.alias("left"), F.array().cast("array<array<bigint>>").alias("lines"))
    return F.aggregate(sizes, start, part, lambda s: s["lines"])


def shuffle_to_shards(rows: DataFrame, shards: int = 24, seed: int = 42, parts_per_group: int | None = None,
                      identity: tuple[str, ...] | None = None) -> DataFrame:
    """``rows`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, from 0 without gaps in each.

    Shard sizes differ by one row at most, and any row is as likely in any place as any other.
    Each row draws its number by itself, so equal rows are placed independently; the numbers are
    written before any row is ranked, so a task that runs again deals as before. ``identity`` can
    name columns that no two rows share the values of. Then their hash is the number, nothing has to
    be written, and equal seeds, rows and ``parts_per_group`` give equal results. Columns named ``shard`` or ``slot``
    are replaced. Nulls are values like others; repeated rows are dealt one by one; shards stay
    empty when there are fewer rows than shards.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    if parts_per_group is None:
        parts_per_group = 1 + int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // GROUPS
    parts = GROUPS * parts_per_group
    number = identity or (F.monotonically_increasing_id(),)
    hashed = rows.select(F.struct(*kept).alias("row"), F.xxhash64(F.lit(seed), *number).alias("draw"))
    if not identity:
        shared_dir(rows.sparkSession)
        hashed = hashed.checkpoint()
    dealt = hashed.withColumn("part", F.pmod(F.xxhash64("draw", F.lit(1)), F.lit(parts)).cast("int"))

    counts = dealt.groupBy("part").agg(F.count("*").alias("n"))
    in_groups = (counts.groupBy((F.col("part") % GROUPS).alias("group"))
                 .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts")))
    total = F.aggregate("groups", F.lit(0).cast("bigint"), lambda a, g: a + g["n"])
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                       lambda s: F.floor(F.col("total") / shards) + (s < F.col("total") % shards).cast("bigint"))
    groups = (in_groups.agg(F.sort_array(F.collect_list(F.struct("group", "n", "parts"))).alias("groups"))
              .withColumn("total", total)
              .withColumn("lines", communication_matrix(F.transform("groups", lambda g: g["n"]), room, F.lit(seed)))
              .select(F.explode(F.arrays_zip("groups", "lines")).alias("g")))
    lines = (groups.select(F.col("g.groups.group").alias("group"), F.col("g.groups.parts").alias("parts"), F.col("g.lines").alias("room"))
             .repartition("group")
             .withColumn("lines", communication_matrix(F.transform("parts", lambda p: p["n"]), F.col("room"), F.lit(seed), F.col("group")))
             .select(F.explode(F.arrays_zip("parts", "lines")).alias("p"))
             .select(F.col("p.parts.part").alias("part"), F.col("p.lines").alias("line")))
    # A row's rank in its part says which shard's share it falls into.
    ends = F.aggregate("line", F.array(F.lit(0).cast("bigint")), lambda a, n: F.array_append(a, F.element_at(a, -1) + n))
    placed = (numbered(dealt, "part", "draw", "rank").join(lines.select("part", ends.alias("ends")), "part")
              .withColumn("shard", (F.size(F.filter("ends", lambda e: e <= F.col("rank"))) - 1).cast("int"))
              .withColumn("draw", F.xxhash64("draw", F.lit(2))))
    return numbered(placed.select("row", "shard", "draw"), "shard", "draw", "slot").select(
        *(F.col(f"row.`{c}`").alias(c) for c in kept), "shard", "slot")
