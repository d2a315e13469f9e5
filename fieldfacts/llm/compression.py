"""Quality rules that reject texts by how well they compress.

Repetitive text compresses far better than prose, and random or encoded text far
worse. Prose also compresses better the longer it is, so the limits depend on length.
How well good texts compress differs between collections by more than it does between good
and bad texts of one collection, so close limits are learned from texts known to be good.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfacts.llm.words import rows, utf8

_LEVEL = 3


@dataclass(frozen=True)
class Band:
    """Accepted compression ratios, original by compressed size, of texts of ``from_bytes`` or more."""

    from_bytes: int
    lowest: float
    highest: float


# Prose in European languages lies well inside these bands at zstandard level 3. They are for
# collections without labels; ``learn_limits`` gives closer ones.
BANDS = (Band(0, 1.2, 2.5), Band(512, 1.2, 2.75), Band(2_048, 1.4, 3.0), Band(16_384, 1.6, 3.5))
CHUNK_BYTES = 4_096
# Share of a text's chunks that may lie outside the band of their length.
BAD_CHUNKS = 0.5
# Good texts that a length needs to get its own limits.
LEAST_TEXTS = 30
# Ratios may lie so far beyond those of the learned texts.
MARGIN = 0.02


def _within(size: int, packed: int, bands: tuple[Band, ...]) -> bool:
    band = max((b for b in bands if b.from_bytes <= size), key=lambda b: b.from_bytes)
    return band.lowest <= size / packed <= band.highest


def text_counts(text: str, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines and words in repeated three-word windows."""
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    lines = Counter(line for line in text.split("\n") if line.encode().split())
    dup_lines = lines.total() - len(lines)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return word_chars, symbols, dup_lines, 0
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered[at:at + 3] = b"\1\1\1"
    return word_chars, symbols, dup_lines, sum(covered)


def _chunks(data: bytes, size: int) -> list[bytes]:
    """The full chunks of a text, the last of which ends with it."""
    if len(data) < size:
        return []
    return [data[at:at + size] for at in (*range(0, len(data) - size, size), len(data) - size)]


def _judge(bands: tuple[Band, ...], chunk_bytes: int, bad_chunks: float, min_words: int, max_repeated: float,
           chunk_band: Band | None):
    chunk_bands = (chunk_band,) if chunk_band else bands
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "ratio", "bad_chunk_share", "kept"]
    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False)
        for batch in batches:
            out = []
            for (data,) in rows([batch], "text"):
                data = data.as_py()
                words = data.split()
                word_chars, symbols, dup_lines, repeated = text_counts(data.decode("utf-8", "replace"), words)
                failed = len(words) < min_words or repeated > max_repeated * len(words)
                packed = len(packer.compress(data))
                chunks = _chunks(data, chunk_bytes)
                bad = sum(not _within(chunk_bytes, len(packer.compress(chunk)), chunk_bands) for chunk in chunks)
                share = bad / max(1, len(chunks))
                kept = not failed and _within(len(data), packed, bands) and share <= bad_chunks
                out.append((len(words), word_chars, symbols, dup_lines, repeated, failed, len(data) / packed, share, kept))
            columns = zip(*out) if out else [[]] * len(types)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, map(list, columns), types)], names=names)
    return run


def learn_limits(docs: DataFrame, labels: DataFrame, least_texts: int = LEAST_TEXTS,
                 min_words: int = 50, max_repeated: float = 0.5) -> dict[str, tuple[Band, ...] | Band]:
    """``bands`` and ``chunk_band`` for the functions below, from the ratios of good texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``, 1 for good texts. Each
    half octave of length gets the range of its good texts, and full chunks get one of their own.
    Where fewer than ``least_texts`` are known, ``BANDS`` hold, widened to these. Good texts that fail the word
    rules teach nothing. Every good text counts: ratios are measured where the texts are read and only
    these are joined to the labels, so no text is shuffled. One row per length reaches the driver.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False)
        for batch in batches:
            found = []
            for doc_id, data in rows([batch], "doc_id", "text"):
                data = data.as_py()
                words = data.split()
                if len(words) < max(1, min_words) or text_counts(data.decode("utf-8", "replace"), words)[3] > max_repeated * len(words):
                    continue
                ratio = len(data) / len(packer.compress(data))
                found.append((doc_id.as_py(), int(2 * math.log2(len(data))), ratio, ratio))
                if chunks := [CHUNK_BYTES / len(packer.compress(chunk)) for chunk in _chunks(data, CHUNK_BYTES)]:
                    found.append((doc_id.as_py(), -1, min(chunks), max(chunks)))
            types = (batch.column("doc_id").type, pa.int32(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array([x[k] for x in found], kind) for k, kind in enumerate(types)],
                                  names=["doc_id", "step", "lowest", "highest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    good = labels.where("quality = 1").select("doc_id").distinct()
    ranges = {r.step: r for r in docs.where("doc_id is not null").select("doc_id", utf8("text").alias("text"))
              .mapInArrow(measure, f"doc_id {kind}, step int, lowest double, highest double").join(good, "doc_id").groupBy("step")
              .agg(F.count("*").alias("n"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest")).collect()}

    def band(step: int, size: int) -> Band:
        usual = max((b for b in BANDS if b.from_bytes <= size), key=lambda b: b.from_bytes)
        if not (known := ranges.get(step)):
            return Band(size, usual.lowest, usual.highest)
        lowest, highest = known.lowest - MARGIN, known.highest + MARGIN
        if known.n < least_texts:
            lowest, highest = min(lowest, usual.lowest), max(highest, usual.highest)
        return Band(size, lowest, highest)

    steps = range(max(ranges, default=-1) + 2)
    bands = {b.from_bytes: b for b in (*BANDS, *(band(k, math.ceil(2 ** (k / 2))) for k in steps))}
    return {"bands": tuple(bands[size] for size in sorted(bands)), "chunk_band": band(-1, CHUNK_BYTES)}


def compression_verdicts(docs: DataFrame, bands: tuple[Band, ...] = BANDS, chunk_bytes: int = CHUNK_BYTES,
                         bad_chunks: float = BAD_CHUNKS, min_words: int = 50, max_repeated: float = 0.5,
                         chunk_band: Band | None = None) -> DataFrame:
    """Judge every text by its compression ratio, whole and in chunks of ``chunk_bytes``.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``chunk_band`` holds for chunks, by
    default the one of ``bands`` for their length. Returns a row per input row with the counts
    behind the verdict, ``base_failed`` (under ``min_words`` words, or more than the share
    ``max_repeated`` of them in three-word windows that repeat), the whole text's ``ratio``, the share of chunks out of band and ``kept``. Null and empty texts have
    no words and fail. Repeated rows are judged alike; an empty table gives an empty one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        _judge(bands, chunk_bytes, bad_chunks, min_words, max_repeated, chunk_band),
        f"doc_id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, ratio double, bad_chunk_share double, kept boolean")


def keep_compressible(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` whose text passes ``compression_verdicts``, with all their columns.

    The verdict travels beside the row through the same task, so nothing is shuffled or joined.
    """
    schema = docs.schema
    judge = _judge(*(limits.get(k, v) for k, v in (("bands", BANDS), ("chunk_bytes", CHUNK_BYTES),
                                                   ("bad_chunks", BAD_CHUNKS), ("min_words", 50), ("max_repeated", 0.5),
                                                   ("chunk_band", None))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).fill_null(b"")
            numbered = pa.record_batch([pa.array(range(len(text)), pa.int64()), text], names=["doc_id", "text"])
            for verdicts in judge([numbered]):
                yield batch.filter(verdicts.column("kept"))

    return docs.mapInArrow(run, schema)
