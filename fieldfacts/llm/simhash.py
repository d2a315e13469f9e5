"""Near-duplicate groups by SimHash fingerprints.

Texts that share most of their shingles have fingerprints that differ in few bits.
Pairs within the distance are found by walking a binary trie of the fingerprints
against itself: a pair of nodes carries the bits in which their prefixes differ, and is
given up once they exceed the distance. To spread the trie over the cluster, the
fingerprint is cut into one block more than the distance has bits. Of any pair within
the distance at least one block is equal, so it meets in the subtrie below that block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldfacts.llm.components import connected_components
from fieldfacts.llm.words import rows, utf8
from fieldfacts.session import shared_dir

_SEED = 42
# Fingerprints that one subtrie walk holds, unless a single block value has more.
_HELD = 500_000
# Node pairs that are opened at a time.
_PAIRS = 400_000


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit by bit the majority of the hashes of all ``shingle``-word runs; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    count = len(words) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, _SEED) for run in runs), np.uint64, count)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


class _Groups:
    """Groups of neighbours in a sorted array, joined as links are found."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self._count()

    def _count(self) -> None:
        self.changes = np.r_[0, np.cumsum(self.root[1:] != self.root[:-1])]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above
        self._count()

    def one(self, lo_a: np.ndarray, hi_a: np.ndarray, lo_b: np.ndarray, hi_b: np.ndarray) -> np.ndarray:
        """Whether both ranges lie in one and the same group."""
        return ((self.changes[hi_a - 1] == self.changes[lo_a]) & (self.changes[hi_b - 1] == self.changes[lo_b])
                & (self.root[lo_a] == self.root[lo_b]))


def trie_groups(keys: np.ndarray, shared_bits: int, distance: int) -> np.ndarray:
    """For sorted, distinct 64-bit keys, the position of each key's group head.

    Links join keys that agree in the first ``shared_bits`` bits and differ in at most
    ``distance`` others. Node pairs that already lie in one group are not opened.
    """
    groups = _Groups(len(keys))
    top = keys >> np.uint64(64 - shared_bits)
    first = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    last = np.r_[first[1:], len(keys)]
    many = last - first > 1
    zeros = np.zeros(int(many.sum()), np.int64)
    stack = [(63 - shared_bits, np.stack([first[many], last[many], first[many], last[many], zeros]))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        pairs = pairs[:, ~groups.one(*pairs[:4])  | (pairs[0] == pairs[2]) & (groups.changes[pairs[1] - 1] != groups.changes[pairs[0]])]
        lo_a, hi_a, lo_b, hi_b, differing = pairs
        leaf = (hi_a - lo_a == 1) & (hi_b - lo_b == 1)
        if leaf.any():
            a, b = lo_a[leaf], lo_b[leaf]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= distance
            groups.join(a[near], b[near])
            lo_a, hi_a, lo_b, hi_b, differing = pairs[:, ~leaf]
        if bit < 0 or not len(lo_a):
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum(keys >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        count = ones[bit]
        mid_a, mid_b = hi_a - count[hi_a] + count[lo_a], hi_b - count[hi_b] + count[lo_b]
        own = lo_a == lo_b
        children = np.concatenate([
            np.stack([lo_a, mid_a, mid_b, hi_b, differing + 1]),
            np.stack([mid_a, hi_a, lo_b, mid_b, differing + 1])[:, ~own],
            np.stack([lo_a, mid_a, lo_b, mid_b, differing]),
            np.stack([mid_a, hi_a, mid_b, hi_b, differing])], axis=1)
        full = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        single = (children[0] == children[2]) & (children[1] - children[0] == 1)
        if (children := children[:, full & ~single]).shape[1]:
            stack.append((bit - 1, children))
    return groups.root


def _links(block_bits: int, distance: int):
    """Stars of near fingerprints below each block value, from rows sorted by turn and turned key."""
    def found(turn: int, keys: list[int]) -> pa.RecordBatch:
        turned = np.array(keys, np.int64).view(np.uint64) ^ np.uint64(1 << 63)
        root = trie_groups(turned, block_bits, distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        back = np.uint64(turn * block_bits)
        plain = [x >> back | x << np.uint64(64) - back if turn else x for x in (turned[linked], turned[root[linked]])]
        return pa.record_batch([pa.array(x.view(np.int64)) for x in plain], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, keys = (None, None), []
        for batch in batches:
            for turn, key in zip(batch.column("turn").to_pylist(), batch.column("turned").to_pylist()):
                here = turn, key >> 64 - block_bits
                if here != latest:
                    if keys and (turn != latest[0] or len(keys) >= _HELD):
                        yield found(latest[0], keys)
                        keys = []
                    latest = here
                keys.append(key)
        if keys:
            yield found(latest[0], keys)
    return run


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values within ``distance`` bits into their groups.

    A group of n gets under n links for each block, never all of its pairs.
    """
    bits = 64 // (distance + 1)
    turned = " union all ".join(
        f"select {turn} as turn, {f'(shiftleft(fingerprint, {turn * bits}) | shiftrightunsigned(fingerprint, {64 - turn * bits}))' if turn else 'fingerprint'}"
        " ^ (-9223372036854775807L - 1L) as turned from {f}" for turn in range(distance + 1))
    spread = fingerprints.sparkSession.sql(turned, f=fingerprints)
    return (spread.repartition("turn", F.expr(f"shiftright(turned, {64 - bits})")).sortWithinPartitions("turn", "turned")
            .mapInArrow(_links(bits, distance), "a bigint, b bigint"))


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``fingerprint``, ``root``, which tells groups apart, and ``component_id``."""
    shared_dir(docs.sparkSession)
    docs = docs.withColumn("text", utf8("text"))
    kept = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for (text,) in rows([batch], "text")], np.uint64)
            yield pa.record_batch([*(batch.column(f.name) for f in kept), pa.array(prints.view(np.int64))], names=[*(f.name for f in kept), "fingerprint"])

    prints = docs.mapInArrow(run, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "fingerprint bigint"])).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance)).toDF("fingerprint", "root")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    heads = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(heads, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``fingerprint`` is 16 hex digits
    and ``component_id`` the smallest ``doc_id`` that links of at most ``distance`` differing
    bits lead to, the row's own included. Texts without words, null ones among them, share the
    fingerprint zero. Copies are linked through their one fingerprint, so a group of any size
    costs one node; rows with a null ``doc_id`` get the smallest other one of their group.
    An empty table gives an empty one.
    """
    return (_grouped(docs.select("doc_id", "text"), shingle, distance)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest ``doc_id``; one with a null id stays only if its group has no other.
    Of rows with one id in a group a fixed one stays, and of equal rows any one.
    """
    # Two hashes of the whole row tell all rows apart but equal ones, which can stand for each other.
    key = ["_row", "_check"]
    keyed = docs.select(F.struct("*").alias("_doc"), "doc_id", "text", F.xxhash64(*docs.columns).alias("_row"), F.xxhash64(F.lit(1), *docs.columns).alias("_check"))
    heads = (_grouped(keyed.select("doc_id", "text", *key), shingle, distance).groupBy("root")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *key)).alias("head")).select("head._row", "head._check"))
    first = F.row_number().over(Window.partitionBy(*key).orderBy("_row"))
    return keyed.join(heads, key, "left_semi").withColumn("_copy", first).where("_copy = 1").select("_doc.*")
