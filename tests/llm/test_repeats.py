"""Repeated passages and near duplicates against brute-force versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fieldfacts.llm.fm_index import FmIndex
from fieldfacts.llm.simhash import fingerprint, keep_one_per_group, near_duplicates, trie_groups
from fieldfacts.llm.substrings import remove_repeated_passages

DOCS = "doc_id bigint, text string, anchor string"


def made_up_docs():
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice("abcdefghijklmnop") * draw.randint(1, 3) for _ in range(n))
    shared, line = prose(60), prose(12)
    texts = [prose(80), f"{prose(20)} {shared} {prose(30)}", f"{shared}\n{prose(5)}", f"{prose(9)} {shared[:90]} {prose(9)}",
             "tick tock " * 60, "", None, " \t\n", "one", prose(35), *(f"{prose(40)} {line} {prose(40)}" for _ in range(8))]
    texts += [texts[9], texts[0].replace(" ", "  ")]
    return [(k, text, "x") for k, text in enumerate(texts)] + [(0, texts[0], "x"), (None, "lonely", None)]


def cut(rows, window):
    words = [(text or "").encode().split() for _, text, _ in rows]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    for (doc_id, _, _), w in zip(rows, words):
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        yield doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("hot_anchor", [100_000, 2])
@pytest.mark.parametrize("window", [10, 35])
def test_repeated_passages_go(spark, window, hot_anchor):
    rows = made_up_docs()
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS), window, hot_anchor).drop("kept").collect()
    assert Counter(map(tuple, got)) == Counter(cut(rows, window))


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def test_index_counts_like_a_scan():
    draw = np.random.default_rng(1)
    pieces = [draw.integers(1, 4, draw.integers(1, 30)) for _ in range(12)]
    text = np.concatenate([np.r_[piece, 0] for piece in pieces])
    index = FmIndex(text, 3)
    for size in (1, 2, 5):
        for start in range(len(text) - size):
            pattern = text[start:start + size]
            if (pattern == 0).any():
                continue
            low, high = np.array([0]), np.array([len(text)])
            for word in pattern[::-1]:
                low, high = index.prepend(np.array([word]), low, high)
            windows = np.lib.stride_tricks.sliding_window_view(text, size)
            assert high[0] - low[0] == (windows == pattern).all(axis=1).sum()


def test_trie_finds_the_groups_of_all_pairs():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    keys = [c ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 48, 2, dtype=np.uint64)) for c in centres for _ in range(30)]
    keys = np.unique(np.array(keys, np.uint64))
    found = trie_groups(keys, 16, 3)
    want = np.arange(len(keys))
    for _ in range(len(keys)):
        near = (np.bitwise_count(keys[:, None] ^ keys) <= 3) & (keys[:, None] >> np.uint64(48) == keys >> np.uint64(48))
        lower = np.where(near, want, len(keys)).min(axis=1)
        if (lower == want).all():
            break
        want = lower
    assert (found == want).all()


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = made_up_docs()
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert prints == {doc_id: fingerprint((text or "").encode(), 3) for doc_id, text, _ in rows}
    group = {k: {k} for k in prints}
    for _ in prints:
        group = {k: set().union(*(group[j] for j in prints if (prints[k] ^ prints[j]).bit_count() <= 3)) for k in prints}
    assert {r.doc_id: r.component_id for r in got} == {k: min(x for x in g if x is not None) if g != {None} else None for k, g in group.items()}
    assert prints[5] == prints[6] == 0
    kept = keep_one_per_group(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in kept} == {r.component_id for r in got}


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    texts = [text for _, text, _ in made_up_docs()[:4]]
    rows = [(1, texts[0], "x")] * 50 + [(2, texts[0], "x"), (2, texts[1], "x"), (1, texts[1], "y"), (None, texts[1], "x"),
                                        (None, texts[2], "x"), (None, texts[2], "y"), (None, texts[3], "x")]
    kept = [(r.doc_id, r.text) for r in keep_one_per_group(spark.createDataFrame(rows, DOCS)).collect()]
    assert Counter(kept) == Counter([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3])])


def test_clashing_column_names_are_kept(spark):
    rows = [(1, "same text here", 5, "a"), (2, "same text here", 6, "b"), (3, "something else altogether", 7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _row int, _check string")
    assert sorted(map(tuple, keep_one_per_group(docs).collect())) == [rows[0], rows[2]]
