"""Rules over text statistics: their exact meaning and their accuracy on unseen texts, all made up here."""

import math
import random

from fieldfacts.llm.rule_ensemble import RuleEnsemble, learn_quality, score_quality, tree_rules, with_statistics

SCHEMA = "doc_id bigint, text string, label string"
LABELS = "doc_id bigint, quality int"


def text_of(good, draw):
    words = ["".join(draw.choices("abcdeilnorst", k=draw.randint(2, 9))) for _ in range(draw.randint(40, 400))]
    if not good and draw.random() < 0.5:
        words = [w + "%#" for w in words]
    elif not good:
        words = words[:8] * (len(words) // 8)
    return " ".join(words) + "."


def test_unseen_texts_are_told_apart(spark):
    draw = random.Random(2)
    quality = {k: int(draw.random() < 0.8) for k in range(900)}
    docs = spark.createDataFrame([(k, text_of(good, draw), "x") for k, good in quality.items()], SCHEMA)
    labels = spark.createDataFrame([(k, good) for k, good in quality.items() if k % 3] + [(5000, 1), (None, 1), (3, None)], LABELS)
    model = learn_quality(docs, labels)
    assert 0 < len(model.weights) < 100
    got = {r.doc_id: r.predicted for r in score_quality(docs, model).collect() if r.doc_id % 3 == 0}
    assert sum(got[k] == quality[k] for k in got) >= 0.97 * len(got)


def test_statistics_and_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Ab ab ab\n\nAb ab ab\n 12%.", "a"), (2, None, "b"), (2, "", None), (None, "x " * 300_000, None)], SCHEMA)
    found, names = with_statistics(docs, "doc_id")
    row = dict(zip([n.rstrip("_") for n in names], next(r for r in found.collect() if r.doc_id == 1)[1:]))
    assert row == {"length": 7, "word_length": 16 / 7, "distinct_words": 3 / 7, "distinct_lines": 2 / 3, "line_words": 7 / 3,
                   "symbols": 1 / 24, "stops": 1 / 24, "digits": 2 / 24, "capitals": 2 / 24, "letters": 12 / 24}
    model = RuleEnsemble(-1.0, {(("length_", False, 5.0), ("digits_", False, 0.0)): 3.0, (("length_", True, 0.0),): -2.0})
    scores = sorted(((r.doc_id or 0), r.score, r.predicted) for r in score_quality(docs, model).collect())
    expected = [(0, -1, 0), (1, 2, 1), (2, -3, 0), (2, -3, 0)]
    assert all(a[0] == b[0] and math.isclose(a[1], 1 / (1 + math.exp(-b[1]))) and a[2] == b[2] for a, b in zip(scores, expected))
    assert score_quality(docs.limit(0), model).count() == 0


def test_equal_labels_and_no_labels_give_one_score(spark):
    docs = spark.createDataFrame([(k, f"text {k}", None) for k in range(4)], SCHEMA)
    for labels in ([], [(k, 1) for k in range(4)]):
        model = learn_quality(docs, spark.createDataFrame(labels, LABELS))
        assert score_quality(docs, model).select("score").distinct().count() == 1


def test_rules_follow_the_paths_of_a_printed_tree():
    printed = """  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 0.0
     Else (feature 1 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    low = ("a", True, 0.5)
    assert tree_rules(printed, ["a", "b"]) == [(low,), (low, ("b", True, 0.0002)), (low, ("b", False, 0.0002)), (("a", False, 0.5),)]
