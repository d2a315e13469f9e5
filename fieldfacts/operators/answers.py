"""Answers of submissions: expansion, matrix instances and emitted answer rows.

A submission's ``answers`` map holds one answer per question. Answer facts emit
zero or more rows per answer, depending on the question's options and the JSON
type of the value; matrix answers repeat child questions over instances and are
replaced by their children. Everything here is column expressions over arrays
within one row, so no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfacts.functions import json_values as jv
from fieldfacts.sources.schemas import MATRIX_VALUE, MATRIX_VALUE_TEXT

# Response types that answer facts emit at top level.
EMITTED_TYPES = ["text", "radio", "multiselect", "slider", "number", "date", "matrix"]

_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def explode_answers(subs: DataFrame, *keep: str) -> DataFrame:
    """One row per ``answers`` map entry: ``keep`` columns, ``answer_pos`` (1-based), ``answer``."""
    return subs.select(*keep, F.posexplode("answers").alias("answer_pos", "answer_key", "answer")) \
               .withColumn("answer_pos", F.col("answer_pos") + 1)


def matrix_instances(value_text: Column) -> Column:
    """A matrix value parsed into its instances (child question id -> child answer)."""
    return jv.whole_json(value_text, MATRIX_VALUE)


def matrix_children(value_text: Column, instances: Column | None = None, texts: Column | None = None) -> Column:
    """Children of a matrix value: array of ``struct<instance_id, child_key, unit>``.

    The value is parsed twice: with variant-typed ``value``/``remarks`` (which
    keep the JSON type) and with a text-typed ``value``, which keeps each
    number exactly as written. The child's ``unit`` carries both, the text as
    ``value_text``. Instances count from 1 in document order. Callers that
    already hold the parsed ``instances`` and ``texts`` pass them in.
    """
    inst = matrix_instances(value_text) if instances is None else instances
    text = jv.whole_json(value_text, MATRIX_VALUE_TEXT) if texts is None else texts
    per_instance = F.transform(inst, lambda m, i: F.transform(
        F.map_entries(m), lambda e, j: F.struct(
            (i + 1).cast("int").alias("instance_id"), e.getField("key").alias("child_key"),
            e.getField("value").withField(
                "value_text", F.get(F.map_values(F.get(text, i)), j).getField("value")).alias("unit"))))
    return F.flatten(F.filter(per_instance, lambda a: a.isNotNull()))


def explode_matrix(answers: DataFrame, *keep: str) -> DataFrame:
    """One row per matrix instance and child answer, in document order.

    ``instance_id`` counts instances from 1; empty instances give nothing and a
    value that is not a JSON list of instances gives nothing.
    """
    inst = answers.where(F.col("answer.responseType") == "matrix").select(
        *keep, F.col("answer.qid").alias("parent_qid"),
        F.col("answer.criteriaId").alias("parent_criteria_id"),
        F.col("answer.evidenceMethod").alias("parent_ecm"),
        F.explode(matrix_children(F.col("answer.value"))).alias("c"))
    return inst.select(*keep, "parent_qid", "parent_criteria_id", "parent_ecm",
                       F.col("c.instance_id").alias("instance_id"), F.col("c.child_key").alias("child_key"),
                       F.col("c.unit").alias("child"))


def as_variant_answer(answer: Column) -> Column:
    """A top-level answer with ``value``/``remarks`` parsed to variants, like a matrix child.

    The raw JSON text of the value stays in ``value_text``.
    """
    return answer.withField("value", jv.parsed(answer.getField("value"))) \
                 .withField("remarks", jv.parsed(answer.getField("remarks"))) \
                 .withField("value_text", answer.getField("value"))


def answer_units(answers: DataFrame, *keep: str) -> DataFrame:
    """The answers that facts are built from: top-level answers and matrix children.

    A matrix answer whose value holds at least one instance is replaced by its
    children (``instance_id`` 1..n, the parent's ids and type kept in ``parent``); every
    other answer stays, with ``instance_id`` and ``parent`` NULL. ``unit`` has
    variant value and remarks in both cases, and the value's text in ``value_text``.
    Both cases come out of one generator, so the input is computed once.
    """
    parent_type = "struct<qid:string,criteriaId:string,responseType:string,evidenceMethod:string>"
    answer = F.col("answer")
    # Children carry only the parent's identity, not its whole matrix value.
    parent = F.struct(*[answer.getField(f).alias(f) for f in ["qid", "criteriaId", "responseType",
                                                             "evidenceMethod"]])
    is_matrix = answer.getField("responseType") == "matrix"
    # Parse each matrix value once; the children are built from the parsed columns.
    parsed = answers.withColumns({
        "_inst": F.when(is_matrix, matrix_instances(answer.getField("value"))),
        "_text": F.when(is_matrix, jv.whole_json(answer.getField("value"), MATRIX_VALUE_TEXT)),
    })
    expand = F.coalesce(F.size("_inst") > 0, F.lit(False))
    own = F.array(F.struct(F.lit(None).cast("int").alias("instance_id"),
                           as_variant_answer(answer).alias("unit"),
                           F.lit(None).cast(parent_type).alias("parent")))
    children = F.transform(matrix_children(answer.getField("value"), F.col("_inst"), F.col("_text")),
                           lambda c: F.struct(c.getField("instance_id").alias("instance_id"),
                                              c.getField("unit").alias("unit"), parent.alias("parent")))
    units = F.when(expand, children).otherwise(own)
    return parsed.select(*keep, F.explode(units).alias("u")).select(
        *keep, F.col("u.instance_id").alias("instance_id"), F.col("u.unit").alias("unit"),
        F.col("u.parent").alias("parent"))


def option_catalog(questions: DataFrame) -> DataFrame:
    """Questions with options keyed by canonical JSON value, for exact matching."""
    return questions.select(
        F.col("_id").alias("q_id"),
        F.col("externalId").alias("q_external_id"),
        F.col("question").alias("q_text"),
        F.col("responseType").alias("q_response_type"),
        F.col("criteriaId").alias("q_criteria_id"),
        F.transform(F.coalesce("options", F.array().cast("array<struct<value:string,label:string>>")),
                    lambda o: F.struct(jv.canonical(o.getField("value")).alias("cv"),
                                       o.getField("label").alias("label"))).alias("q_options"))


def emitted_rows(unit: Column, options: Column) -> Column:
    """Array of ``struct<answer, label>`` that one answer emits.

    * a question without options emits the value with the first label, when
      the answer has labels;
    * a string or integer value emits one row per option of exactly that JSON
      value (1 is not "1"), labelled with the answer's first label or '';
    * a list value emits one row per (element, equal option) pair, labelled
      with the option's label; repeated elements repeat;
    * the unanswered value "" additionally emits one row labelled ''.

    Prefer :func:`with_emitted_rows`, which computes the per-answer values once
    instead of inside every option comparison.
    """
    v = unit.getField("value")
    return _emitted(v, F.schema_of_variant(v), F.to_json(v), jv.display_text(v, unit.getField("value_text")),
                    unit.getField("payload").getField("labels"), jv.list_elements(v, unit.getField("value_text")),
                    options)


def _emitted(v, kind, canon, shown, labels, elements, options):
    first_label = F.get(labels, 0)
    row_t = "array<struct<answer:string,label:string>>"
    empty = F.array().cast(row_t)
    free = F.when((F.size(options) == 0) & (F.coalesce(F.size(labels), F.lit(0)) > 0),
                  F.array(F.struct(shown.alias("answer"), first_label.alias("label"))))
    single = F.when(kind.isin("STRING", *_INT_TYPES), F.transform(
        F.filter(options, lambda o: o.getField("cv") == canon),
        lambda o: F.struct(shown.alias("answer"), F.coalesce(first_label, F.lit("")).alias("label"))))
    multi = F.when(kind.startswith("ARRAY"), F.flatten(F.transform(
        elements,
        lambda e: F.transform(F.filter(options, lambda o: o.getField("cv") == e.getField("cv")),
                              lambda o: F.struct(e.getField("shown").alias("answer"),
                                                 o.getField("label").alias("label"))))))
    unanswered = F.when((kind == "STRING") & (canon == F.lit('""')),
                        F.array(F.struct(F.lit("").alias("answer"), F.lit("").alias("label"))))
    return F.concat(F.coalesce(free.cast(row_t), empty), F.coalesce(single.cast(row_t), empty),
                    F.coalesce(multi.cast(row_t), empty), F.coalesce(unanswered.cast(row_t), empty))


def with_emitted_rows(units: DataFrame, options: str = "q_options", out: str = "row", outer: bool = False) -> DataFrame:
    """Explode each unit (``unit`` column) into the rows it emits, as ``out``.

    With ``outer``, a unit that emits nothing stays, with a null ``out``.

    The value's JSON type, canonical text, shown text and list elements are
    computed once per answer as columns, then matched against the options.
    """
    unit = F.col("unit")
    v = unit.getField("value")
    raw = unit.getField("value_text")
    prepared = units.withColumns({
        "_kind": F.schema_of_variant(v), "_canon": F.to_json(v), "_shown": jv.display_text(v, raw),
        "_elements": F.transform(jv.list_elements(v, raw), lambda e: F.struct(
            F.to_json(e.getField("v")).alias("cv"),
            jv.display_text(e.getField("v"), e.getField("t")).alias("shown"))),
    })
    rows = _emitted(v, F.col("_kind"), F.col("_canon"), F.col("_shown"),
                    unit.getField("payload").getField("labels"), F.col("_elements"), F.col(options))
    return prepared.withColumn(out, (F.explode_outer if outer else F.explode)(rows)).drop("_kind", "_canon", "_shown", "_elements")
