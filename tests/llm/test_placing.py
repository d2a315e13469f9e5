"""Archives, address rules, mixing and sharding."""

import gzip
from collections import Counter, defaultdict
from math import comb

from pyspark.sql import functions as F

from fieldfacts.llm import warc
from fieldfacts.llm.mixing import mix_sources, pfair_schedule
from fieldfacts.llm.sharding import hypergeometric, shuffle_to_shards
from fieldfacts.llm.urls import judge_urls


def test_archives_give_back_what_was_written(spark, tmp_path):
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
    html = {1: "x" * 200, 2: "x" * 200, 3: None, 4: "", 5: tricky, 6: "short", 7: "short", 8: "é" * 100, 9: "x" * 200}
    pages = warc.with_duplicates(spark.createDataFrame([(k, f"http://a.example/{k}" if k != 4 else None, v) for k, v in html.items()], "page_id bigint, url string, html string"))
    folder = str(tmp_path / "archives")
    warc.write_captures(pages, folder, file_captures=2)
    got = {bytes(r.metadata.block): r for r in warc.assemble_transactions(warc.read_records(spark, folder)).collect()}
    assert len(got) == len(html)
    for page_id, text in html.items():
        row = got[f"page: {page_id}".encode()]
        revisit = page_id in (2, 9)
        assert row.response.type == ("revisit" if revisit else "response") and row.request and row.metadata
        assert row.response.payload_bytes == len((text or "").encode())
        assert row.response.refers_to == (got[b"page: 1"].capture_id if revisit else None)
        assert bytes(row.response.block).partition(b"\r\n\r\n")[2] == (b"" if revisit else (text or "").encode())


def test_captures_with_repeated_or_missing_keys_stay_apart(spark, tmp_path):
    body = "y" * 150
    data = [(1, "http://a.example", body, "x"), (1, "http://b.example", body, "x"), (1, "http://b.example", body, "x"), (1, None, "other", "x"),
            (None, "http://c.example", body, "x"), (None, None, None, "x")]
    pages = spark.createDataFrame(data, "page_id bigint, url string, html string, _first string")
    for rows, folder in ((pages, "some"), (pages.limit(0), "none")):
        warc.write_captures(warc.with_duplicates(rows), str(tmp_path / folder))
    got = warc.assemble_transactions(warc.read_records(spark, str(tmp_path / "some"), payloads=False)).collect()
    assert sorted((bytes(r.metadata.block), r.response.target_uri or "", r.response.payload_bytes) for r in got) == [
        (b"page: ", "", 0), (b"page: ", "http://c.example", 150), (b"page: 1", "", 5), (b"page: 1", "http://a.example", 150),
        (b"page: 1", "http://b.example", 150)]
    revisits = [r for r in got if r.response.type == "revisit"]
    first, = {r.response.refers_to for r in revisits}
    assert len(revisits) == 2 and first.startswith("<urn:capture:page:1:") and all(r.request.block for r in got)
    assert warc.assemble_transactions(warc.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_an_archive_packed_record_by_record_is_read_in_one_pass(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{}>\r\nContent-Length: {}\r\n\r\nHTTP/1.1 200 OK\r\n\r\n{}\r\n\r\n"
    body = "long text " * 300_000
    members = [record.format(k, 19, "") if k else record.format(k, 19 + len(body), body) for k in range(50_000)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip.compress(m.encode(), 1) for m in members))
    got = warc.read_records(spark, str(tmp_path), payloads=False).agg(F.countDistinct("id"), F.sum("payload_bytes"), F.count("block")).first()
    assert tuple(got) == (50_000, len(body), 0)


def test_the_longest_fitting_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("a.example.org", "", "block")]
    urls = ["http://example.org/es/1", "http://www.Example.ORG/es/okay?x", "https://notexample.org/es/", "http://a.example.org", "http://b.a.example.org/x#y",
            "http://org", "org/", None, "http://x.org?/", "http://example.org./es/", "http://example.org/es/1", "a://b://org/", "http://..org/"]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id bigint, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), "none").collect()}

    def want(url):
        rest = (url or "").partition("://")[2]
        host = next((rest[:k] for k, c in enumerate(rest) if c in "/?#"), rest)
        path = next((rest[len(host):][:k] for k, c in enumerate(rest[len(host):]) if c in "?#"), rest[len(host):])
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "none")))

    assert got == {k: want(u) for k, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), spark.createDataFrame([], "host string, path string, verdict string")).count() == 0


def test_mixture_stays_within_a_block_of_its_targets(spark):
    sizes = {"a": 300, "b": 120, "c": 40, None: 30}
    rows = [(k, s, 5) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(0, "a", 5)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, mix_epoch int"), {"a": 5.0, "b": 3.0, "c": 1.0}, block_rows=4).orderBy("mix_position").collect()
    assert [r.mix_position for r in mixed] == list(range(len(mixed)))
    first = Counter((r.doc_id, r.source) for r in mixed if r.mix_epoch == 0)
    assert first == Counter((k, s) for k, s, _ in rows)
    total, so_far = Counter(r.source for r in mixed), Counter()
    assert abs(total["a"] / total["b"] - 5 / 3) < 0.1
    for at, row in enumerate(mixed, 1):
        so_far[row.source] += 1
        assert all(abs(so_far[s] - at * n / len(mixed)) < 5 for s, n in total.items())
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, source string")).count() == 0


def test_shards_have_exact_sizes_and_no_gaps(spark):
    for n in (0, 5, 1003):
        rows = spark.createDataFrame([(k % 1000, None, 9) for k in range(n)], "doc_id bigint, text string, shard int")
        got = shuffle_to_shards(rows, 7).collect()
        slots = defaultdict(list)
        for r in got:
            slots[r.shard].append(r.slot)
        assert Counter(r.doc_id for r in got) == Counter(k % 1000 for k in range(n))
        assert sorted(len(slots[s]) for s in range(7)) == sorted(n // 7 + (s < n % 7) for s in range(7))
        assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_hypergeometric_counts_follow_their_law(spark):
    n, total, marked, drawn = 20_000, 50, 20, 12
    args = (F.lit(x).cast("bigint") for x in (total, marked, drawn))
    seen = {r.x: r["count"] for r in spark.range(n).select(hypergeometric(*args, F.col("id")).alias("x")).groupBy("x").count().collect()}
    expected = {x: n * comb(marked, x) * comb(total - marked, drawn - x) / comb(total, drawn) for x in range(drawn + 1)}
    assert sum((seen.get(x, 0) - e) ** 2 / e for x, e in expected.items() if e > 5) < 30


def test_equal_rows_are_placed_independently(spark):
    rows = spark.createDataFrame([(k // 200, None) for k in range(4_000)], "doc_id bigint, text string")
    shards = defaultdict(Counter)
    for r in shuffle_to_shards(rows, 10).collect():
        shards[r.doc_id][r.shard] += 1
    assert all(len(c) == 10 and max(c.values()) < 50 for c in shards.values())


def test_sources_stay_within_a_block_of_their_targets(spark):
    weights = {"hot": 1 / 3, "tiny": 0.0004, **{f"s{k}": (2 / 3 - 0.0004) / 19 for k in range(19)}}
    streams = spark.createDataFrame([(s, w, int(w * 60_000)) for s, w in weights.items()], "stream string, weight double, pieces bigint")
    got = pfair_schedule(streams).orderBy("slot").collect()
    assert [r.slot for r in got] == list(range(len(got))) and len(got) >= 60_000
    so_far = Counter()
    for at, row in enumerate(got, 1):
        assert row.piece == so_far[row.stream]
        so_far[row.stream] += 1
        # A block has four pieces.
        assert all(abs(so_far[s] - at * w) < 4 for s, w in weights.items())
