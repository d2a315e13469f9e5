"""Deep trees, cut-off stream attempts, strict texts and geodesic distances."""

import json
import math

import pytest
from pyspark.sql import functions as F
from fieldfacts.operators.answers import matrix_instances
from fieldfacts.plans.projects import parse_task_date
from fieldfacts.plans.quality import REFERENCE_CHECKS, orphan_references
from fieldfacts.sources.schemas import TABLES


def theme_solutions(spark, **children):
    names = spark.createDataFrame([], TABLES["solutions"]).columns
    rows = [dict.fromkeys(names) | {"_id": key, "type": "observation", "themes": [
        {"type": "theme", "externalId": "root", "name": "root", "children": text, "criteria": None}]} for key, text in children.items()]
    return spark.createDataFrame([tuple(row[n] for n in names) for row in rows], TABLES["solutions"])


def test_empty_tables_keep_their_reference_rows(spark, tables):
    got = orphan_references(spark, tables()).collect()
    assert {(r.source, r.reference) for r in got} == {(s, c) for s, c, _ in REFERENCE_CHECKS}
    assert all(r.documents == r.null_refs == r.orphans == 0 for r in got)


@pytest.mark.parametrize("text, day", [
    ("2025-06-01", "2025-06-01"), ("01/06/2025", "2025-06-01"), ("2025-06-01T00:00:00.000Z", "2025-06-01"),
    ("2025-06-01T00:00:00.000+05", None), ("2025-06-01T00:00:00.5Z", None), ("2025-6-1", None), ("", None), ("2025-13-01", None)])
def test_task_dates_have_exact_shapes(spark, text, day):
    got = spark.createDataFrame([(text,)], "t string").select(parse_task_date(F.col("t")).cast("string")).first()[0]
    assert got == day


def test_text_after_a_matrix_value_voids_it(spark):
    value = '[{"q": {"qid": "q", "value": "R1"}}]'
    rows = [(value,), (value + " x",), (value + ", " + value,), ("[]",), ("{}",), (None,), (value.replace('"', "'"),),
            (value.replace('"R1"', "NaN"),), (value[:-1],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(F.size(F.coalesce(matrix_instances(F.col("v")), F.array()))).collect()]
    assert got == [1, 0, 0, 0, 0, 0, 0, 0, 0]
