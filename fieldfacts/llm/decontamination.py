"""Benchmark items found in a collection, even with their numbers, names or units changed.

Text and items are rewritten as templates: numbers, names and units become typed
placeholders. Windows of template words are joined on their hash. Matches at about the same
distance between their places in text and item are one occurrence of the item. It counts as
found if an occurrence has most of its windows and replaces each of the item's own values
with one and the same other value throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfacts.llm.words import Rolling, rows, utf8

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
# Words that edits may add to or take from an occurrence. Matches are grouped for each of these, since wide groups
# can mix passages that recur, and once for the whole text, for items that other text tears apart.
DRIFTS = (4, 16)
# Items shorter than a window are one window of their own length; shorter than this they occur by chance.
SHORTEST_ITEM = 3
# Bits of the Bloom filter that sifts texts before the join, a power of two: 16 MB, however many items there are.
# 10 million windows let 2 % of all others pass, and the join drops those.
SIFT_BITS = 1 << 27
# Units of length, mass, time, volume, money and temperature that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ms s sec min h hr hours minutes seconds days weeks months years "
         "ml cl l gal % usd eur gbp dollars euros pounds cents degrees").split()
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# The last four bits of a word's code say what it is.
_NUMBER, _UNIT, _TITLE, _ENDS = 1, 2, 4, 8
_PLACEHOLDERS = np.array([xxhash.xxh64_intdigest(b"<" + kind + b">") for kind in (b"number", b"name", b"unit")], np.uint64)


def _plain(word: bytes) -> str:
    return _EDGES.sub("", word.decode("utf-8", "replace")).lower()


class _Codes(dict):
    """Hash and kind of each word, remembered for the words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        text, plain = word.decode("utf-8", "replace"), _plain(word)
        bare = text.lstrip("\"'([{¿¡«„“”")
        kind = (_NUMBER * any(map(str.isdigit, plain)) | _UNIT * (plain in UNITS)
                | _TITLE * (bare[:1].isupper() and not bare[1:2].isupper()) | _ENDS * (text.rstrip("\"')]}»”")[-1:] in (".", "!", "?", ":")))
        code = self[word] = xxhash.xxh64_intdigest(plain.encode()) & ~15 | kind
        return code


def _template(words: list[bytes], codes: _Codes) -> tuple[np.ndarray, np.ndarray]:
    """Template word hashes, and which of them are placeholders.

    A capitalised word is a name unless it begins the text or a sentence.
    """
    coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    kind = (coded & np.uint64(15)).astype(np.int64)
    before = np.r_[_ENDS, kind[:-1]]
    number = kind & _NUMBER > 0
    unit = (kind & _UNIT > 0) & (before & _NUMBER > 0) & ~number
    name = (kind & _TITLE > 0) & (before & _ENDS == 0) & ~number & ~unit
    plain = coded & ~np.uint64(15)
    return np.select([number, name, unit], list(_PLACEHOLDERS), plain), number | name | unit


def _bits(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each window in the filter."""
    return windows & (SIFT_BITS - 1), (windows >> 32) & (SIFT_BITS - 1)


def _sift(items: DataFrame) -> np.ndarray:
    """Bloom filter of the items' windows. Its filled words reach the driver, at most ``SIFT_BITS / 64`` of them."""
    place = F.explode(F.array(F.col("window").bitwiseAND(SIFT_BITS - 1), F.shiftright("window", 32).bitwiseAND(SIFT_BITS - 1)))
    filled = (items.select(place.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")).toArrow())
    sift = np.zeros(SIFT_BITS // 64, np.int64)
    sift[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()
    return sift


def _windows(size: int, shorter: tuple[int, ...], sift: Broadcast | None):
    """Template windows of each text: hash, position and the values behind its placeholders.

    Windows of placeholders alone say nothing and are left out. Items, for which there is no ``sift`` yet, have windows
    of ``size`` words or, if they are shorter, one of their own length. Texts have windows of ``size`` and of all
    ``shorter`` lengths, as far as the sift lets them pass.
    """
    schema = pa.schema([("window", pa.int64()), ("words", pa.int32()), ("at", pa.int32()), ("slots", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, rolling = _Codes(), {n: Rolling(n) for n in (size, *shorter)}
        for batch in batches:
            which, hashes, lengths, places, slots = [], [], [], [], []
            for row, (text,) in enumerate(rows([batch], "text")):
                words = text.as_py().split()
                fitting = [n for n in rolling if n <= len(words)]
                if not fitting:
                    continue
                template, filled = _template(words, codes)
                for n in fitting if sift else [max(fitting)]:
                    found = rolling[n](template).view(np.int64)
                    keep = np.convolve(filled, np.ones(n, np.int64), "valid") < n
                    if sift:
                        for bit in _bits(found):
                            keep &= (sift.value[bit >> 6] >> (bit & 63)) & 1 > 0
                    at = np.flatnonzero(keep)
                    which += [row] * len(at)
                    hashes.append(found[at])
                    lengths += [n] * len(at)
                    places += at.tolist()
                    slots += [[_plain(words[k]) for k in range(a, a + n) if filled[k]] for a in at.tolist()]
            kept = batch.select([name for name in batch.schema.names if name != "text"]).take(pa.array(which, pa.int64()))
            columns = (np.concatenate(hashes) if hashes else [], lengths, places, slots)
            yield pa.record_batch([*kept.columns, *map(pa.array, columns, schema.types)], names=[*kept.schema.names, *schema.names])
    return run


# Share of values in ``v`` that stand where the item's own value is mostly replaced so. Sorted, equal pairs are neighbours.
_ALIKE = """aggregate(array_sort(v), named_struct('sum', 0, 'most', 0, 'run', 0, 'last', cast(null as struct<own: string, other: string>)),
    (a, x) -> named_struct(
        'sum', if(x.own <=> a.last.own, a.sum, a.sum + a.most),
        'most', if(x.own <=> a.last.own, greatest(a.most, if(x <=> a.last, a.run + 1, 1)), 1),
        'run', if(x <=> a.last, a.run + 1, 1), 'last', x),
    a -> (a.sum + a.most) / size(v))"""


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         least_share: float = LEAST_SHARE, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """Every document and item that it holds: ``doc_id, text_hash, item_id, share, consistency``.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``. ``share`` is the
    part of the item's distinct windows that its best occurrence has, ``consistency`` the part of its
    values that are replaced alike throughout, 1 without values; both are at least ``least_share``. An item
    shorter than a window says too little to be known by its template, so it must stand there with its own
    values. Items that are null or have under ``shortest`` words are never found. Rows with one id are told
    apart by ``text_hash``; repeated rows count once.
    """
    def split(table: DataFrame, key: str, shorter: tuple[int, ...], sift: Broadcast | None) -> DataFrame:
        kind = table.schema[key].dataType.simpleString()
        data = table.select(key, F.xxhash64("text").alias("text_hash"), utf8("text").alias("text"))
        return data.mapInArrow(_windows(window, shorter, sift),
                               f"{key} {kind}, text_hash bigint, window bigint, words int, at int, slots array<string>")

    items = split(benchmark.where("text is not null").dropDuplicates(["item_id", "text"]), "item_id", tuple(range(shortest, window)), None)
    shorter = tuple(sorted(r.words for r in items.where(F.col("words") < window).select("words").distinct().collect()))
    sift = docs.sparkSession.sparkContext.broadcast(_sift(items))
    items = items.withColumnRenamed("text_hash", "item_hash").withColumnRenamed("slots", "item_slots").withColumnRenamed("at", "item_at")
    lengths = items.groupBy("item_id", "item_hash").agg(F.countDistinct("window").alias("windows"))
    # Ranges of distances overlap by half, so that one of them holds any occurrence whole.
    ranges = [f"struct({drift} as drift, floor((at - item_at) / {drift}) + {k} as number)" for drift in DRIFTS for k in (0, 1)]
    occurrence = F.expr(f"array(struct(0 as drift, bigint(at - item_at) as number), {', '.join(ranges)}, struct(-1 as drift, 0L as number))")
    hits = (split(docs, "doc_id", shorter, sift).join(items, ["window", "words"])
            .where((F.col("words") == window) | (F.col("slots") == F.col("item_slots"))).withColumn("occurrence", F.explode(occurrence)))
    pair = ["doc_id", "text_hash", "item_id", "item_hash"]
    found = (hits.groupBy(*pair, "occurrence").agg(F.countDistinct("window").alias("found"),
                                     F.collect_set(F.struct("window", "item_slots", "slots")).alias("matches"))
             .join(lengths.withColumnRenamed("item_id", "_item"), F.col("_item").eqNullSafe(F.col("item_id")) & (lengths["item_hash"] == hits["item_hash"]))
             .select("doc_id", "text_hash", "item_id", hits["item_hash"], (F.col("found") / F.col("windows")).alias("share"), "matches")
             .where(F.col("share") >= least_share))
    # Pairs of values: the item's, and what stands in its place.
    values = F.flatten(F.transform("matches", lambda m: F.arrays_zip(m["item_slots"].alias("own"), m["slots"].alias("other"))))
    return (found.withColumn("v", values)
            .withColumn("consistency", F.when(F.size("v") == 0, 1.0).otherwise(F.expr(_ALIKE)))
            .where(F.col("consistency") >= least_share)
            .groupBy(*pair).agg(F.max(F.struct("share", "consistency")).alias("best"))
            .select("doc_id", "text_hash", "item_id", "best.share", "best.consistency").distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = find_benchmark_items(docs, benchmark, **limits).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left_anti")
