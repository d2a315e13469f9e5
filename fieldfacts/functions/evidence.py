"""Evidence files attached to answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameter: prefix that turns a stored file path into a link.
EVIDENCE_BASE = "https://files.example.org/"


def answer_files(answer: Column) -> Column:
    """The files of one answer, as the evidence facts count them.

    ``fileName`` when present (even if empty); otherwise all ``instanceFileName``
    lists concatenated in order, a null list counting as none.
    """
    inst = F.filter(answer.getField("instanceFileName"), lambda x: x.isNotNull())
    return F.coalesce(answer.getField("fileName"),
                      F.flatten(F.coalesce(inst, F.array().cast(
                          "array<array<struct<name:string,sourcePath:string>>>"))))


def file_count(answer: Column) -> Column:
    return F.size(F.coalesce(answer_files(answer), F.array())).cast("bigint")


def evidence_links(files: Column, base: str = EVIDENCE_BASE) -> Column:
    """Each file's link (base + path, a null path counting as ''), joined with ' , '."""
    return F.array_join(
        F.transform(files, lambda f: F.concat(F.lit(base), F.coalesce(f.getField("sourcePath"), F.lit("")))),
        " , ")
