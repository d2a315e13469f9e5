"""Quality, language, toxicity and benchmark rules on small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from fieldfacts.llm.compression import _chunks, compression_verdicts, keep_compressible, learn_limits
from fieldfacts.llm.decontamination import drop_contaminated, find_benchmark_items
from fieldfacts.llm.language import identify_languages, learn_languages
from fieldfacts.llm.toxicity import BUCKETS, fit, learn_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, kept string"
DRAW = random.Random(11)
SYLLABLES = {"xa": "ba ko mi ten lor sha vi dun pre gal".split(), "xb": "ørk fjå tsi brüm quel njo zæp wyr hix gnu".split()}


def prose(language="xa", words=200):
    return " ".join("".join(DRAW.choices(SYLLABLES[language], k=DRAW.randint(1, 4))) for _ in range(words))


def test_repetitive_texts_are_rejected(spark):
    phrases = [prose(words=9) for _ in range(3)]
    stuck = " ".join(f"{phrases[DRAW.randrange(3)]} {k} {k * 7}" for k in range(600))
    rows = [(1, prose(), "a"), (2, stuck, "b"), (3, None, "c"), (4, "", "d"), (5, prose(words=49), "e"), (6, "all the same " * 40, None), (None, prose(), "f")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in compression_verdicts(docs).collect()}
    assert {k for k, r in got.items() if r.kept} == {1, None}
    assert got[3].n_words == got[4].n_words == 0 and got[3].base_failed and got[5].base_failed
    assert got[6].n_repeat_words == 120 and got[6].base_failed and got[6].word_chars == 400
    assert sorted(map(str, keep_compressible(docs).collect())) == sorted(str(r) for r in docs.collect() if r.doc_id in (1, None))
    assert compression_verdicts(docs.limit(0)).count() == keep_compressible(docs.limit(0)).count() == 0


def test_symbols_and_repeated_lines_are_counted(spark):
    row = compression_verdicts(spark.createDataFrame([(1, "a # b\n\na # b\n \nc|d\x1ce\na # b", None)], SCHEMA)).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 14, 4, 2, 9)


def test_languages_are_told_apart(spark):
    taught = spark.createDataFrame([(prose(x), x) for x in SYLLABLES for _ in range(20)] + [(None, "xa"), (prose(), None)], "text string, lang string")
    samples = learn_languages(taught)
    assert sorted(samples) == ["xa", "xb"]
    rows = [(k, prose(x, 40).upper() if k % 2 else prose(x, 40), x) for k, x in enumerate(["xa", "xb"] * 20)]
    odd = [(100, None, None), (101, "", None), (102, "12 34 ²½ !", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows + odd, SCHEMA), samples).collect()}
    assert all(got[k].lang_pred == x and 0.5 < got[k].score <= 1 for k, _, x in rows)
    assert {got[k].lang_pred for k in (100, 101, 102)} == {"und"}
    assert identify_languages(spark.createDataFrame(odd, SCHEMA), {}).where("lang_pred = 'und'").count() == 3


def test_languages_are_learned_from_whole_texts(spark):
    ends = [(f"xstart{k} {prose('xa', 700)} xend{k}", "xa") for k in range(60)]
    long = [(f"{prose('xb', 40_000)} last", "xb"), (prose("xa", 40_000), "xa")]
    samples = learn_languages(spark.createDataFrame(ends + long, "text string, lang string"), sample_bytes=100_000)
    assert samples["xb"].endswith(b" last") and samples["xa"].count(b"xstart") == samples["xa"].count(b"xend") > 10
    assert len(samples["xa"]) < 110_000


def test_every_byte_of_a_long_text_lies_in_a_chunk():
    for size in (3, 4, 5, 8, 11):
        data = bytes(range(size))
        chunks = _chunks(data, 4)
        assert set(b"".join(chunks)) == (set(data) if size >= 4 else set()) and all(len(c) == 4 for c in chunks)
        assert len(chunks) == (-(-size // 4) if size >= 4 else 0)


def test_pairs_of_words_count_more_than_their_sum():
    both, one, other, none = [np.array(x, np.int64) for x in ([1, 2], [1], [2], [3])]
    model = fit(np.array([1, 0, 0, 0] * 200, np.float32), [both, one, other, none] * 200, least_difference=0.5, epochs=60)
    assert len(model.weights) == BUCKETS
    assert model.score(both) > 0.8 and max(map(model.score, (one, other, none))) < 0.3


def test_marked_texts_score_high(spark):
    # "zonk" and "blarg" stand for insults; all texts are made up for the test.
    rows = [(k, f"{prose(words=30)} {'zonk blarg' if k % 4 == 0 else ''} {prose(words=30)}", None) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(900, None), (901, 1)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(rows + [(500, None, None), (501, "", None)], SCHEMA)
    got = {r.doc_id: r for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert all(got[k].predicted == int(k % 4 == 0) for k in range(300, 400))
    assert got[500].predicted == got[501].predicted == 0
    assert score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).count() == 402


def test_benchmark_items_are_found_when_their_values_change(spark):
    item = "A train leaves the old station with 120 people and after 3 stops Maria counts 45 people, so how many people left the train before Maria counted?"
    changed = item.replace("120", "300").replace("Maria", "Peter").replace("45", "77")
    mixed = item.replace("Maria", "Peter", 1).replace("120", "9")
    other = "The old station has a train that people like, and Maria counts the stops."
    texts = [f"{prose()} {item} {prose()}", f"{prose()}. {changed} {prose()}", other, None, "", prose(), mixed]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, prose(), "y")], SCHEMA)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, None)], "item_id bigint, text string")
    got = find_benchmark_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id != 6} == {(0, 7), (1, 7)}
    kept = drop_contaminated(docs, bench).select("doc_id", "kept").collect()
    assert {(r.doc_id, r.kept) for r in kept} - {(6, "x")} == {(2, "x"), (3, "x"), (4, "x"), (5, "x"), (0, "y")}
    assert find_benchmark_items(docs, bench.limit(0)).count() == find_benchmark_items(docs.limit(0), bench).count() == 0


def test_limits_learned_from_good_texts_reject_junk(spark):
    # Symbol junk and random characters are made up for the test.
    junk = lambda words: " ".join(w + "%%% and&&& |" if k % 3 == 0 else w for k, w in enumerate(prose(words=words).split()))
    noise = " ".join("".join(chr(DRAW.randint(0x21, 0x24F)) for _ in range(6)) for _ in range(55))
    good = [(k, prose(words=(150, 1_500)[k % 2]), None) for k in range(120)]
    docs = spark.createDataFrame([*good, (200, junk(130), None), (201, junk(1_200), None), (202, noise, None)], SCHEMA)
    labels = spark.createDataFrame([(k, 1) for k in range(100)] + [(200, 0), (None, 1)], "doc_id bigint, quality int")
    limits = learn_limits(docs, labels)
    got = {r.doc_id: r for r in compression_verdicts(docs, **limits).collect()}
    assert not any(got[k].base_failed or got[k].kept for k in (200, 201, 202))
    assert got[201].bad_chunk_share == 1 and sum(got[k].kept for k in range(100)) == 100 and sum(got[k].kept for k in range(100, 120)) >= 18
    assert keep_compressible(docs, **limits).where("doc_id >= 200").count() == 0
    assert not compression_verdicts(docs.where("doc_id = 202"), **learn_limits(docs, labels.limit(0))).first().kept


def test_benchmark_items_are_found_beside_variants_and_with_recurring_phrases(spark):
    item = ("The shop sells 12 red apples at a price of 3 coins in the morning, and later the shop sells 15 red apples at a price of 4 coins "
            "in the morning, so what did it earn?")
    variant = item.replace("12", "31").replace("15", "44").replace("of 3", "of 8").replace("of 4", "of 9")
    edited = item.replace("and later", "and then much later")
    scrambled = item.replace("12 red", "7 red").replace("of 4", "of 7").replace("red apples", "green pears")
    texts = [f"{prose()} {item} {prose()}", f"{prose()} {item} {variant} {prose()}", f"{variant} {prose()} {edited}", scrambled, prose()]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    got = {r.doc_id: r for r in find_benchmark_items(docs, bench).collect()}
    assert set(got) == {0, 1, 2} and got[0].share == got[0].consistency == got[1].share == got[1].consistency == 1
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {3, 4}


def test_short_benchmark_items_are_found_with_their_own_values_only(spark):
    texts = ["So: who wrote Hamlet? He did.", "So: who wrote Ulysses?", "Who wrote it", "who  WROTE Hamlet", "Who wrote Hamlet?", "wrote Hamlet?", "add 3 and 4", "add 3 and 5"]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Hamlet?"), (3, "Add 3 and 4")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, bench).collect()} == {(0, 1), (3, 1), (4, 1), (6, 3)}


def test_a_worksheet_of_thousands_of_variants_is_judged(spark):
    """One text repeats an item 1,500 times with other numbers, then has it once as it is."""
    item = "A farmer has {} cows and buys {} more cows at the market, so how many cows does the farmer have now?"
    sheet = " ".join(item.format(k + 100, 3 * k + 7) for k in range(1_500))
    docs = spark.createDataFrame([(1, f"{sheet} {item.format(5, 6)}", None), (2, prose(words=40_000), None)], SCHEMA)
    got = find_benchmark_items(docs, spark.createDataFrame([(7, item.format(5, 6))], "item_id bigint, text string")).collect()
    assert [(r.doc_id, r.share, r.consistency) for r in got] == [(1, 1.0, 1.0)]


def test_all_words_of_long_texts_are_learned(spark):
    """An insult made up for this test stands among more words than any limit would keep."""
    rows = [(k, " ".join(f"{a}{b}{k % 7}" for a in "abcdefghijkl" * 3 for b in (prose(words=90).split())) + (" zorgwit" if k % 3 == 0 else ""), None) for k in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(60)], "doc_id bigint, toxic int")
    model = learn_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame([(1, "zorgwit", None), (2, "other", None)], SCHEMA), model).collect()}
    assert got[1] > got[2] + 0.1


def test_limits_are_learned_from_every_good_text(spark):
    # Random characters are made up for the test.
    noise = " ".join("".join(chr(DRAW.randint(0x21, 0x24F)) for _ in range(6)) for _ in range(55))
    ids = spark.range(20_001).withColumnRenamed("id", "doc_id")
    last = ids.select(F.max_by("doc_id", F.xxhash64("doc_id"))).first()[0]
    docs = ids.withColumn("text", F.when(F.col("doc_id") == last, noise).otherwise(prose(words=60)))
    limits = learn_limits(docs, ids.withColumn("quality", F.lit(1)))
    assert compression_verdicts(docs.where(F.col("doc_id") == last), **limits).first().kept
