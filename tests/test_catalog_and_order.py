"""Theme trees, question order, exact order statistics and arrival order."""

import datetime as dt
import json
import random


from fieldfacts.operators.ranking import value_at_rank
from fieldfacts.plans.catalog import question_sequence_positions, theme_criteria_map


def theme(ext, name, children=None, criteria=None, as_text=True):
    node = {"type": "theme", "externalId": ext, "name": name}
    if children is not None:
        node["children"] = json.dumps(children) if as_text else children
    if criteria is not None:
        node["criteria"] = [{"criteriaId": c} for c in criteria]
    return node


def test_theme_tree(spark, tables):
    deep = [theme("D.1", "T", children=[theme("D.1.1", "U", criteria=["c3", "c1"], as_text=False)],
                  criteria=["ignored"], as_text=False),
            theme("D.2", "V", criteria=["c2"], as_text=False)]
    roots = [theme("D", "Dom", children=deep, criteria=["ignored-too"]),
             theme("E", "Leaf", criteria=["c4", "c1"]),
             {"type": "theme", "externalId": "F", "name": "Bad", "children": "[{oops", "criteria": [{"criteriaId": "c9"}]}]
    base = tables(solutions=[{"_id": "S", "type": "observation", "themes": roots}])
    got = sorted((r.criteria_id, r.domain_external_id, r.parent_external_id, r.depth)
                 for r in theme_criteria_map(spark, base).collect())
    assert got == [("c1", "E", "E", 1), ("c2", "D", "D.2", 2), ("c3", "D", "D.1.1", 3), ("c4", "E", "E", 1)]


def test_question_sequence(spark, tables):
    sols = [{"_id": "S", "type": "observation", "questionSequenceByEcm": {"OB": {"s1": ["Q3", "Q1", None, "Q3"]}}}]
    base = tables(solutions=sols)
    got = sorted((r.question_external_id, r.position) for r in question_sequence_positions(spark, base).collect())
    assert got == [("Q1", 2), ("Q3", 1)]


def test_value_at_rank_matches_sorting(spark):
    rng = random.Random(3)
    rows = [("hot", rng.uniform(-5, 500)) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.choice([1.0, 2.0, rng.uniform(0, 50)])) for i in range(700)]
    rows += [(None, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    targets = [(g, (len(vs) + 1) // 2) for g, vs in groups.items()] + [("hot", 1), ("hot", 3000)]
    for g, k in targets:
        t = spark.createDataFrame([(g, k)], "g string, k long")
        got = value_at_rank(df, t, ["g"], "v", "k", bin_width=7.0).collect()
        assert [r.v for r in got] == [sorted(groups[g])[k - 1]]
