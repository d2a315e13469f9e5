"""Removal of word passages that occur more than once in a collection.

Two equal windows of ``window`` words choose the same anchor, the run of
``ANCHOR_WORDS`` words with the smallest hash inside them. So the collection is cut
into shards by anchor, equal windows always meet in one shard, and only text around
anchors that occur twice or more travels. Each shard builds a compressed index of
its text and streams the same text through it, backwards, to find the repeated spans.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfacts.llm.fm_index import FmIndex
from fieldfacts.llm.words import Rolling, hashes_of, rows, utf8
from fieldfacts.session import shared_dir

ANCHOR_WORDS = 8
# Windows in a piece of text; longer runs around one anchor are cut, which changes no result.
PIECE_WINDOWS = 64
# Words that one index holds, unless a single anchor has more.
SHARD_WORDS = 1_000_000
# An anchor with more occurrences than this would overload its shard; see ``_pieces``.
HOT_ANCHOR = 100_000


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, by doubling."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[:len(values) - width + have], values[width - have:]) if have < width else values


def _smallest(grams: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window."""
    return _sliding(np.minimum, grams, window - ANCHOR_WORDS + 1)


def _anchors(window: int):
    """Distinct anchors of a text, twice if they are chosen in more than one place."""
    width = window - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling(ANCHOR_WORDS)
        padding = np.zeros(width - 1, np.uint64)
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words = text.as_py().split()
                if len(words) < window:
                    found.append(None)
                    continue
                grams = rolling(hashes_of(words))
                smallest = np.concatenate([padding, _smallest(grams, window), padding])
                anchors, places = np.unique(grams[_sliding(np.maximum, smallest, width) == grams], return_counts=True)
                found.append(np.concatenate([anchors, anchors[places > 1]]).view(np.int64))
            yield pa.record_batch([batch.column("doc"), pa.array(found, pa.list_(pa.int64()))],
                                  names=["doc", "anchors"])
    return run


def _pieces(window: int):
    """Text around repeated anchors, keyed by the anchor.

    Of equal pieces in a task only the first brings its text, the second an empty one as a sign
    that there are more, and the rest none. Around a hot anchor each window is a piece, keyed by
    its own hash, so that text which shares no more than the anchor is spread over all shards.
    """
    schema = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("doc", pa.binary()), ("start", pa.int32()),
                        ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling(ANCHOR_WORDS)
        seen: Counter = Counter()
        out: list[tuple] = []
        for doc, text, shared, hot in rows(batches, "doc", "text", "shared", "hot"):
            shared, hot = shared.as_py(), set(hot.as_py() or ())
            if not shared:
                continue
            doc, words = doc.as_py(), text.as_py().split()
            anchors = _smallest(rolling(hashes_of(words)), window).view(np.int64)
            firsts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
            lasts = np.r_[firsts[1:], len(anchors)]
            chosen = np.isin(anchors[firsts], shared)
            for anchor, first, last in zip(*(x[chosen].tolist() for x in (anchors[firsts], firsts, lasts))):
                step = 1 if anchor in hot else PIECE_WINDOWS
                for start in range(first, last, step):
                    piece = b" ".join(words[start:min(start + step, last) + window - 1])
                    key = xxhash.xxh64_intdigest(piece) - (1 << 63)
                    seen[key] += 1
                    out.append((key if anchor in hot else anchor, key, doc, start,
                                piece if seen[key] == 1 else b"" if seen[key] == 2 else None))
            if len(seen) > 300_000:
                seen.clear()
            if len(out) >= 20_000:
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)
    return run


def _search(window: int):
    """Index whole groups of anchors, ``SHARD_WORDS`` at a time, and stream their pieces through the index.

    Equal pieces are indexed once. One that occurs twice is a repeated span from end to end,
    so only the others are searched, each against all.
    """
    schema = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()),
                        ("spans", pa.list_(pa.int32()))])

    def searched(pieces: dict[tuple[int, int], list]) -> pa.RecordBatch:
        numbers = defaultdict(itertools.count(1).__next__)
        coded = [[*map(numbers.__getitem__, words), 0] for words, _ in pieces.values()]
        text = np.fromiter(itertools.chain.from_iterable(coded), np.int64)
        ends = np.flatnonzero(text == 0)
        starts = np.r_[0, ends[:-1] + 1]
        whole = np.fromiter((again for _, again in pieces.values()), bool, len(pieces))
        index = FmIndex(text, len(numbers))
        once = np.flatnonzero(~whole)
        pattern, left, right = index.repeated_spans(text, starts[once], ends[once], window)
        pattern = np.concatenate([once[pattern], np.flatnonzero(whole)])
        order = np.argsort(pattern, kind="stable")
        pattern = pattern[order]
        spans = np.stack([np.concatenate([left, starts[whole]])[order] - starts[pattern],
                          np.concatenate([right, ends[whole]])[order] - starts[pattern]], axis=1).ravel()
        which, counts = np.unique(pattern, return_counts=True)
        keys = list(pieces)
        offsets = np.r_[0, np.cumsum(2 * counts)].astype(np.int32)
        return pa.record_batch([pa.array([keys[k][0] for k in which], pa.int64()),
                                pa.array([keys[k][1] for k in which], pa.int64()),
                                pa.ListArray.from_arrays(pa.array(offsets), pa.array(spans.astype(np.int32)))],
                               schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[tuple[int, int], list] = {}
        held, latest = 0, None
        for anchor, piece, text in rows(batches, "anchor", "piece", "text"):
            key = anchor.as_py(), piece.as_py()
            if held >= SHARD_WORDS and key[0] != latest:
                yield searched(pieces)
                pieces, held = {}, 0
            latest = key[0]
            words = text.as_py().split()
            if key in pieces:
                pieces[key] = [pieces[key][0] or words, True]
            else:
                pieces[key] = [words, not words]
                held += window
        if pieces:
            yield searched(pieces)
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, digests, kept_texts = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words, spans = text.as_py().split(), spans.as_py()
                n_words.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, [s["first"] for s in spans], 1)
                    np.add.at(edges, [s["last"] for s in spans], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept = b" ".join(words)
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_texts.append(kept)
            out = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                   pa.array(digests, pa.string())]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            yield pa.record_batch([*out, pa.array(kept_texts, pa.binary())], names=[*names, "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35, hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts elsewhere.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id, n_words, n_removed, kept_sha256`` and the ``kept`` text with
    words joined by one space. All occurrences go, the first included, and windows are
    judged on the input. A null or empty text has no words; a text shorter than the
    window keeps all; repeated rows are copies of each other, so both lose their
    passages; an empty table gives an empty one.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be {ANCHOR_WORDS} words or more")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Rows may share an id, so a row is known by its id and its text.
    texts = docs.select(F.col("doc_id"), utf8("text").alias("text")).withColumn(
        "doc", F.unhex(F.concat(F.lpad(F.hex(F.xxhash64("doc_id")), 16, "0"),
                                F.lpad(F.hex(F.crc32("text")), 8, "0"))))
    anchors = (texts.select("doc", "text").mapInArrow(_anchors(window), "doc binary, anchors array<bigint>")
               .select("doc", F.explode("anchors").alias("anchor")))
    shared_dir(docs.sparkSession)  # makes sure that checkpoints have a folder
    # Written out, so that adaptive execution can split the join's large partitions.
    repeated = (anchors.groupBy("anchor").count().where("count > 1")
                .select("anchor", F.when(F.col("count") > hot_anchor, F.col("anchor")).alias("hot")).checkpoint())
    shared = (anchors.join(repeated, "anchor").groupBy("doc")
              .agg(F.collect_set("anchor").alias("shared"), F.collect_set("hot").alias("hot")))
    # All columns of the texts stay, so that this join and the last one read a single exchange of them.
    pieces = (texts.join(shared, "doc", "left").select("doc", "doc_id", "text", "shared", "hot")
              .mapInArrow(_pieces(window), "anchor bigint, piece bigint, doc binary, start int, text binary"))
    spans = (pieces.where("text is not null").select("anchor", "piece", "text")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_search(window), "anchor bigint, piece bigint, spans array<int>"))
    by_doc = (pieces.select("anchor", "piece", "doc", "start").join(spans, ["anchor", "piece"])
              .select("doc", F.expr("transform(sequence(0, size(spans) - 2, 2), i -> named_struct("
                                    "'first', start + spans[i], 'last', start + spans[i + 1]))").alias("spans"))
              .groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return (texts.join(by_doc, "doc", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut(window), f"doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))
