"""Filter effects against applying the filters one after the other, on made-up texts."""

import random
from itertools import permutations

from fieldfacts.llm.filter_audit import audit_filters, text_failures

DRAW = random.Random(5)
SCHEMA = "doc_id bigint, text string, source string, digest string"
LABELS = "doc_id bigint, quality int, toxic int"


def some_text():
    words = DRAW.choices(["one", "Two", "THREE", "four", "x#", "\x1cfive"] + [f"w{k}" for k in range(300)], k=DRAW.choice([3, 49, 50, 90]))
    return DRAW.choice([" ", "\n", "\t \v"]).join(words)


def fails(doc, docs):
    text = doc[1] or ""
    words = text.replace("\t", " ").replace("\n", " ").replace("\v", " ").split(" ")
    words = [w for w in words if w]
    smaller = [d for d in docs if (d[1] or "") == text and d[0] is not None and (doc[0] is None or d[0] < doc[0])]
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text), "E": bool(smaller)}


def test_effects_equal_those_of_applying_the_filters(spark):
    texts = [some_text() for _ in range(25)] + [None, "", "   ", "A" * 100_000, " ".join(f"w{k}" for k in range(50_000))]
    docs = [(k, DRAW.choice(texts), DRAW.choice(["a", "b", None, ""]), None) for k in range(80)]
    docs += [docs[3], docs[3], (None, texts[0], "a", "x"), (None, None, None, None)]
    labels = [(k, DRAW.choice([0, 1, None]), DRAW.choice([0, 1])) for k in range(60)] + [(None, 1, 1)]
    marks = {k: (q == 1, t == 1) for k, q, t in labels if k is not None}
    judged = [(d[2] or "", fails(d, docs), *marks.get(d[0], (False, False))) for d in docs]
    expected, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in ("", "a", "b"):
            every = left = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                removed, failing = [j for j in left if j[1][name]], [j for j in every if j[1][name]]
                left = [j for j in left if not j[1][name]]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                expected[part, order, step] = [len(left), len(removed), len(failing) - len(removed), sum(sum(j[1].values()) == 1 for j in failing),
                                               sum(j[2] for j in removed), sum(j[3] for j in removed)]
    failures = text_failures(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS))
    got = {tuple(r[:3]): list(r[3:]) for r in audit_filters(failures).collect()}
    assert got == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}


def test_other_filters_and_no_documents(spark):
    rows = [("p", True, None, 3), ("p", True, True, 4), ("p", False, False, 5)]
    effects = audit_filters(spark.createDataFrame(rows, "part string, X boolean, Y boolean, documents bigint"), "XY", marked=())
    assert sorted(map(tuple, effects.collect())) == [("p", "XY", 1, 5, 7, 0, 3, 10), ("p", "XY", 2, 5, 0, 4, 0, 4),
                                                     ("p", "YX", 1, 8, 4, 0, 0, 4), ("p", "YX", 2, 5, 3, 4, 3, 10)]
    assert audit_filters(text_failures(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS))).count() == 0
