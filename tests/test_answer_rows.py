"""Emitted answer rows for each kind of answer value."""

import json

from builders import answer, observation, question
from fieldfacts.plans.answers import answer_option_rows, matrix_instance_answers

YES_NO = [('"R1"', "Yes"), ('"R2"', "No")]


def rows_for(spark, tables, ans, q):
    base = tables(observation_submissions=[observation("S", {"a": ans})], questions=[q])
    return sorted((r.answer, r.label, r.instance_id) for r in answer_option_rows(spark, base).collect())


def test_free_text_with_label(spark, tables):
    assert rows_for(spark, tables, answer("q", value='"ok"', labels=["ok"]), question("q")) == [("ok", "ok", None)]


def test_free_text_without_labels_emits_nothing(spark, tables):
    assert rows_for(spark, tables, answer("q", value='"ok"'), question("q")) == []


def test_unanswered_without_labels(spark, tables):
    assert rows_for(spark, tables, answer("q", value='""'), question("q")) == [("", "", None)]


def test_unanswered_with_empty_label_emits_twice(spark, tables):
    got = rows_for(spark, tables, answer("q", value='""', labels=[""]), question("q"))
    assert got == [("", "", None), ("", "", None)]


def test_number_keeps_its_text(spark, tables):
    got = rows_for(spark, tables, answer("q", "number", value="9.0", labels=["9.0"]), question("q", "number"))
    assert got == [("9.0", "9.0", None)]


def test_radio_takes_the_answer_label(spark, tables):
    got = rows_for(spark, tables, answer("q", "radio", value='"R1"', labels=["Haan"]),
                   question("q", "radio", YES_NO))
    assert got == [("R1", "Haan", None)]


def test_radio_without_match_emits_nothing(spark, tables):
    got = rows_for(spark, tables, answer("q", "radio", value='"R9"', labels=["x"]),
                   question("q", "radio", YES_NO))
    assert got == []


def test_number_does_not_match_string_option(spark, tables):
    got = rows_for(spark, tables, answer("q", "radio", value="1", labels=["x"]),
                   question("q", "radio", [('"1"', "One")]))
    assert got == []


def test_integer_matches_integer_option(spark, tables):
    got = rows_for(spark, tables, answer("q", "radio", value="1", labels=["x"]),
                   question("q", "radio", [("1", "One")]))
    assert got == [("1", "x", None)]


def test_multiselect_uses_option_labels_and_repeats(spark, tables):
    got = rows_for(spark, tables, answer("q", "multiselect", value='["R2","R1","R9","R1"]', labels=["a", "b"]),
                   question("q", "multiselect", YES_NO))
    assert got == [("R1", "Yes", None), ("R1", "Yes", None), ("R2", "No", None)]


def test_empty_multiselect(spark, tables):
    got = rows_for(spark, tables, answer("q", "multiselect", value="[]"), question("q", "multiselect", YES_NO))
    assert got == []


def test_unlisted_type_emits_nothing(spark, tables):
    got = rows_for(spark, tables, answer("q", "audio", value='"x"', labels=["x"]), question("q", "audio"))
    assert got == []


def test_unknown_question_is_dropped(spark, tables):
    assert rows_for(spark, tables, answer("q", value='"ok"', labels=["ok"]), question("other")) == []


def _child(qid, value, labels):
    return {"qid": qid, "responseType": "text", "value": value, "payload": {"question": ["c?"], "labels": labels},
            "fileName": [{"name": "f", "sourcePath": "p"}]}


def test_matrix_children_replace_the_parent(spark, tables):
    value = json.dumps([{"c1": _child("c1", "x", ["x"]), "c2": _child("c2", 5, ["5"])},
                        {"c1": _child("c1", "y", ["y"]), "c2": _child("c2", 6.50, ["6.5"])}])
    base = tables(observation_submissions=[observation("S", {"m": answer("m", "matrix", value=value)})],
                  questions=[question("m", "matrix"), question("c1"), question("c2")])
    got = sorted((r.question_id, r.instance_id, r.answer) for r in answer_option_rows(spark, base).collect())
    assert got == [("c1", 1, "x"), ("c1", 2, "y"), ("c2", 1, "5"), ("c2", 2, "6.5")]
    inst = sorted((r.instance_id, r.child_question_id, r.child_value, r.child_file_count)
                  for r in matrix_instance_answers(spark, base).collect())
    assert inst == [(1, "c1", '"x"', 1), (1, "c2", "5", 1), (2, "c1", '"y"', 1), (2, "c2", "6.5", 1)]


def test_malformed_matrix_gives_no_instances(spark, tables):
    base = tables(observation_submissions=[observation("S", {"m": answer("m", "matrix", value="[{oops")})],
                  questions=[question("m", "matrix")])
    assert matrix_instance_answers(spark, base).count() == 0


def test_incomplete_submissions_are_ignored(spark, tables):
    base = tables(observation_submissions=[observation("S", {"a": answer("q", value='"ok"', labels=["ok"])},
                                                       completed=False)],
                  questions=[question("q")])
    assert answer_option_rows(spark, base).count() == 0
