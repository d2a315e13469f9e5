"""Mixing of sources to target weights, with the fairness of a Pfair schedule.

Each source delivers pieces of a block. Piece k of a source with weight w is released at k/w and
due at (k+1)/w, counted in pieces of the mixture; of the released pieces the one that is due first
comes next. To work in parallel, this is done from coarse to fine: a stretch of the mixture is
divided into a thousand, each with its own number of pieces of every source, and these stretches are
divided further by themselves, down to single pieces. Each of the four divisions puts a source off
by less than one piece, and a block has four. So every source is always less than one block away
from its target, however long the mixture gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfacts.llm.numbering import numbered
from fieldfacts.session import shared_dir

# Stretches that one is divided into, and how often; the longest mixture has PARTS ** DIVISIONS pieces.
PARTS, DIVISIONS = 1_000, 4
# Pieces of a source whose places are looked up together.
LOOKUP_PIECES = 1_024
BLOCK_ROWS = 8
# Power of a source's size that gives its weight: 1 keeps the sizes, less lifts small sources.
SMOOTHING = 0.9


def _let(value: str, name: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _divide(stretches: DataFrame, size: int) -> DataFrame:
    """Divide stretches into those of ``size`` pieces, as far as the mixture is ``needed``.

    A stretch starts at ``at``; ``s`` has its streams with the ``shares`` they have in it and the pieces they had
    ``before``. Pieces due by the end of a new stretch come first, then released ones that are due soonest.
    """
    due = f"transform(s, (x, i) -> greatest(st.done[i], x.shares * r div {PARTS}))"
    more = f"int({size} * r - aggregate(m, 0L, (a, d) -> a + d))"
    waiting = (f"array_sort(filter(transform(m, (d, i) -> if(d * {PARTS} < s[i].shares * r, "
               "named_struct('due', (d + 1) / s[i].shares, 'at', i), null)), w -> w is not null))")
    chosen = f"transform(slice({waiting}, 1, n), w -> w.at)"
    done = _let(due, "m", _let(more, "n", f"if(n = 0, m, {_let(chosen, 'c', 'transform(m, (d, i) -> if(array_contains(c, i), d + 1L, d))')})"))
    # Values given to a function of higher order are copied, so the lines found so far stay out of ``_let``.
    step = f"named_struct('done', {done}, 'lines', array_append(st.lines, st.done))"
    start = "named_struct('done', array_repeat(0L, size(s)), 'lines', cast(array() as array<array<bigint>>))"
    finish = "zip_with(st.lines, array_append(slice(st.lines, 2, size(st.lines)), st.done), (b, a) -> named_struct('before', b, 'after', a))"
    count = f"least({PARTS}L, (needed - at + {size - 1}) div {size})"
    return (_spread(stretches).withColumn("lines", F.expr(f"aggregate(sequence(1L, {count}), {start}, (st, r) -> {step}, st -> {finish})"))
            .select("at", "needed", "s", F.posexplode_outer("lines").alias("r", "line"))
            .select(F.expr(f"at + bigint(r) * {size}").alias("at"), "needed", F.expr(
                "filter(transform(s, (x, i) -> named_struct('stream', x.stream, 'before', x.before + line.before[i], "
                "'shares', line.after[i] - line.before[i])), x -> x.shares > 0)").alias("s")))


def _deal(stretches: DataFrame) -> DataFrame:
    """The pieces of stretches of :data:`PARTS` pieces, one for each slot."""
    state = "named_struct('done', array_repeat(0L, size(s)), 'picked', cast(array() as array<struct<at: int, piece: bigint>>))"
    first = (f"array_min(transform(s, (x, i) -> if(st.done[i] * {PARTS} div x.shares <= t, "
             f"named_struct('due', ((st.done[i] + 1) * {PARTS} + x.shares - 1) div x.shares, 'at', i), null))).at")
    step = _let(first, "p", "named_struct('done', transform(st.done, (d, i) -> if(i = p, d + 1L, d)), "
                            "'picked', array_append(st.picked, named_struct('at', p, 'piece', s[p].before + st.done[p])))")
    return (_spread(stretches).withColumn("picked", F.expr(f"aggregate(sequence(0L, {PARTS - 1}L), {state}, (st, t) -> {step}, st -> st.picked)"))
            .select("at", "s", F.posexplode_outer("picked").alias("place", "pick"))
            .select(F.expr("s[pick.at].stream").alias("stream"), "pick.piece", F.expr("at + place").alias("slot")))


def _spread(stretches: DataFrame) -> DataFrame:
    """Few bytes hold much work here, so the number of tasks is fixed.

    The results are taken apart by outer explosions: others are preceded by a filter that computes them twice.
    """
    return stretches.repartition(int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions")), "at")


def pfair_schedule(streams: DataFrame) -> DataFrame:
    """Places of pieces in the mixture: ``stream, piece, slot``.

    ``streams`` has ``stream``, ``weight`` above 0 and ``pieces``; the schedule goes on until every stream
    has had that many. Weights are rounded to whole pieces in the longest mixture.
    """
    longest = PARTS ** DIVISIONS
    shares = f"transform(s, x -> named_struct('stream', x.stream, 'before', 0L, 'shares', greatest(1L, bigint(x.weight / total * {longest})), 'pieces', x.pieces))"
    # What rounding leaves goes to the largest stream.
    rest = f"{longest} - aggregate(s, 0L, (a, x) -> a + x.shares)"
    whole = (streams.agg(F.sort_array(F.collect_list(F.struct("weight", "stream", "pieces")), asc=False).alias("s"), F.sum("weight").alias("total"))
             .where("total > 0").withColumn("s", F.expr(shares)).withColumn("rest", F.expr(rest))
             .withColumn("s", F.expr("transform(s, (x, i) -> named_struct('stream', x.stream, 'before', 0L, 'shares', x.shares + if(i = 0, rest, 0L), 'pieces', x.pieces))")))
    stretches = whole.select(F.lit(0).cast("bigint").alias("at"), "s", F.expr(
        f"least({longest}L, array_max(transform(s, x -> bigint(ceil((x.pieces + {DIVISIONS}) / x.shares * {longest})))))").alias("needed"))
    for division in range(DIVISIONS - 1, 0, -1):
        stretches = _divide(stretches, PARTS ** division)
    return _deal(stretches)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = SMOOTHING,
                block_rows: int = BLOCK_ROWS, seed: int = 42) -> DataFrame:
    """``docs`` in mixture order: their columns with ``mix_position`` from 0, ``mix_stream`` and ``mix_epoch``.

    Takes ``source``; a null source is one of its own. ``weights`` gives sources relative weights above 0;
    the others, or all without it, get their number of rows to the power ``smoothing``. The mixture
    ends when every source has been used up once. Until then sources that ran out begin
    again, in the same random order and with the next ``mix_epoch``, so every row occurs once or
    more and the weights hold at every point. Repeated rows count as rows of their own. Columns
    with a result's name are replaced; an empty table gives an empty one.
    """
    if any(not weight > 0 for weight in (weights or {}).values()):
        raise ValueError("weights must be above 0, since every row occurs in the mixture")
    outputs = ("mix_position", "mix_stream", "mix_epoch")
    kept = [c for c in docs.columns if c not in outputs]
    piece_rows = max(1, block_rows // DIVISIONS)
    named = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")).alias("stream"),
                        F.xxhash64(F.lit(seed), *kept).alias("draw"))
    given = F.create_map(*(F.lit(x) for k, v in (weights or {}).items() for x in (f"={k}", float(v)))) if weights else None
    sizes = named.groupBy("stream").agg(F.count("*").alias("n"), F.expr(f"(count(*) + {piece_rows - 1}) div {piece_rows}").alias("pieces"))
    natural = F.pow("n", F.lit(smoothing))
    sizes = sizes.withColumn("weight", F.coalesce(given[F.col("stream")], natural) if weights else natural)
    shared_dir(docs.sparkSession)
    slots = pfair_schedule(sizes).checkpoint()
    # The mixture ends with the piece that completes the last source.
    length = slots.join(sizes, "stream").where("piece = pieces - 1").agg(F.max("slot").alias("last"))
    used = slots.join(F.broadcast(length), F.col("slot") <= F.col("last"))
    counts = used.groupBy("stream").agg(F.count("*").alias("used")).join(sizes.select("stream", "n"), "stream")
    places = (used.groupBy("stream", F.expr(f"piece div {LOOKUP_PIECES}").alias("lookup"))
              .agg(F.sort_array(F.collect_list("slot")).alias("slots")))
    return (numbered(named, "stream", "draw", "rank").join(counts, "stream")
            .withColumn("mix_epoch", F.explode(F.expr(f"sequence(0L, (used * {piece_rows} - 1 - rank) div n)")))
            .withColumn("at", F.expr("rank + mix_epoch * n"))
            .withColumn("piece", F.expr(f"at div {piece_rows}"))
            .withColumn("lookup", F.expr(f"piece div {LOOKUP_PIECES}")).join(places, ["stream", "lookup"])
            .withColumn("mix_position", F.expr(f"slots[int(piece % {LOOKUP_PIECES})] * {piece_rows} + at % {piece_rows}"))
            .select(*(F.col(f"row.`{c}`").alias(c) for c in kept), "mix_position",
                    F.expr("substring(stream, 2)").alias("mix_stream"), "mix_epoch"))
