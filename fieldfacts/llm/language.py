"""Language identification by compression.

Each language has a dictionary of sample text. A text compresses best with the
dictionary of its own language, so the language whose dictionary gives the smallest
output wins, and a narrow win is marked as not accepted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfacts.llm.words import rows

# Sample texts of each language at most, and the bytes after which no further one is taken.
SAMPLE_ROWS, SAMPLE_BYTES = 256, 256_000
# Bytes compressed at a time: longer stretches would become their own dictionary.
BLOCK_BYTES = 1_024
# Least lead over the second language, as a share of its compressed size.
MARGIN = 0.01
UNDECIDED = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """Words in lower case with one blank between them, so that case, digits and marks don't count."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS,
                    sample_bytes: int = SAMPLE_BYTES) -> dict[str, bytes]:
    """Sample text per value of ``lang``: whole texts, drawn by hash, until they have ``sample_bytes``.

    Takes ``text`` and ``lang``. The sample is the same for the same rows, whatever their
    order. Texts that would fill a sample alone are taken only where there are no others. Rows
    with a null in either column teach nothing.
    """
    taught = labelled.where("lang is not null and length(trim(text)) > 0").select(
        "lang", "text", F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("draw"))
    # Texts are drawn by their hashes and sizes alone, so only those that are taken travel. Copies count once.
    order = f"partition by lang order by bytes > {sample_bytes}, draw, bytes"
    drawn = (taught.select("lang", "draw", "bytes").distinct()
             .selectExpr("*", f"row_number() over ({order}) as n").where(F.col("n") <= sample_rows))
    filled = drawn.selectExpr("*", f"sum(bytes) over ({order}) - bytes as before").where(F.col("before") < sample_bytes)
    key = ["lang", "draw", "bytes"]
    filled = taught.join(F.broadcast(filled.select(*key, "n")), key).groupBy("lang", "n").agg(F.min("text").alias("text"))
    found: dict[str, list[bytes]] = {}
    for row in filled.orderBy("lang", "n").select("lang", "text").collect():
        found.setdefault(row.lang, []).append(letters_only(row.text))
    return {lang: b" ".join(texts) for lang, texts in found.items()}


def _classify(samples: dict[str, bytes], margin: float):
    names = sorted(samples)
    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for name in names:
            sample = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(level=3)
            packers.append(zstandard.ZstdCompressor(dict_data=sample, write_content_size=False, write_dict_id=False))

        def judged(text: str | None) -> tuple[str, float, bool]:
            if not names or not any(map(str.isalpha, text or "")):
                return UNDECIDED, 0.0, False
            data = letters_only(text)
            blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(packer.compress(block)) for block in blocks) for packer in packers]
            best = min(range(len(names)), key=sizes.__getitem__)
            least = sizes[best]
            # Weights fall by e for each ``margin`` of extra size, and sum to 1.
            score = 1 / sum(math.exp((least - size) / (least * margin)) for size in sizes)
            second = min((size for k, size in enumerate(sizes) if k != best), default=math.inf)
            return names[best], score, least <= second * (1 - margin)

        for batch in batches:
            out = [judged(text.as_py()) for (text,) in rows([batch], "text")]
            columns = zip(*out) if out else [[], [], []]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch([*(batch.column(name) for name in kept),
                                   *(pa.array(list(x), f.type) for x, f in zip(columns, schema))],
                                  names=[*kept, *schema.names])
    return run


def identify_languages(docs: DataFrame, samples: dict[str, bytes], margin: float = MARGIN,
                       keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The best language of every text: the ``keep`` columns, ``lang_pred``, ``score`` and ``accepted``.

    ``samples`` comes from ``learn_languages``. ``score`` is the winner's share, from 0 to 1;
    ``accepted`` is false where the lead is under ``margin``. A text that is null or has no
    letter gives 'und' with score 0, as does every text if there are no samples; of equal
    sizes the first language in alphabetical order wins. Whole texts are compressed.
    """
    docs = docs.select(*keep, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(_classify(samples, margin),
                           ", ".join([*fields, "lang_pred string", "score double", "accepted boolean"]))
