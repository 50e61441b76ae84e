"""Quality rules, shards, addresses and archives on small invented tables."""

from __future__ import annotations

import gzip
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kiln.llm import kd_sharding, quality_rules, url_filter, warc


def test_repeated_runs_of_words(spark):
    texts = {"a b c x a b c": 6, "a a a a": 4, "a b c": 0, "a b": 0, "": 0, "a b c a b": 0}
    df = spark.createDataFrame([(t, t.split()) for t in texts], "text string, words array<string>")
    assert {r.text: r.n for r in quality_rules.repeated_run_words(df, "words", "n").collect()} == texts


def test_cascade_keeps_what_no_rule_rejects(spark):
    df = spark.range(100).withColumn("rejected_by", F.lit("old"))
    rules = {"never": F.lit(None).cast("boolean"), "odd": F.col("id") % 2 == 1, "large": F.col("id") >= 90}
    kept = quality_rules.screen(df, rules).filter("rejected_by is null").collect()
    assert [r.id for r in kept] == list(range(0, 90, 2))
    assert quality_rules.screen(df.limit(0), rules).count() == 0


def test_rules_with_most_rejections_per_second_come_first():
    rule = lambda name, seconds, rejected: quality_rules.MeasuredRule(name, None, seconds, rejected)
    assert rule("cheap", 0.1, 0.1).gain > rule("dear", 1.0, 0.5).gain > rule("idle", 0.1, 0.0).gain


def test_shards_are_equally_large(spark):
    """A third of the rows are copies of one text; one has no size at all."""
    rows = [(i, 50 + i % 97 if i % 3 else 80, i % 97 if i % 3 else 7, float(i % 13) if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "row long, size long, print long, other double").withColumn("shard", F.lit("own"))
    placed = kd_sharding.kd_shards(df, ["size", "other"], "size", "print", "row", shards=4).collect()
    assert len(placed) == len(rows)
    total, slots = Counter(), defaultdict(list)
    for r in placed:
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(total) == {0, 1, 2, 3}
    assert max(total.values()) < 1.03 * min(total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_sharding.kd_shards(df.limit(0), ["size"], "size", "print", "row").collect() == []


def test_equal_texts_share_a_shard(spark):
    """Few rows, all in pairs, so that every median falls on a pair."""
    df = spark.createDataFrame([(i, 100 + i // 2 % 5, i // 2) for i in range(60)], "row long, size long, print long")
    shards = defaultdict(set)
    for r in kd_sharding.kd_shards(df, ["size"], "size", "print", "row", shards=4).collect():
        shards[r.print].add(r.shard)
    assert all(len(s) == 1 for s in shards.values()) and len(set.union(*shards.values())) == 4


def test_longest_rule_wins(spark):
    urls = {
        "http://A.Example.ORG/es/1?x": ("block", "example.org/es/"), "x://org/en": ("allow", "org/"), "http://org": (None, None), "http://borg/": (None, None),
        "https://b.com/de/": ("block", "com/de/"), "example.org/es/": (None, None), None: (None, None),
    }
    df = spark.createDataFrame([(u, "own") for u in urls], "url string, kept string")
    got = {r.url: r for r in url_filter.judge(df, url_filter.RULES).collect()}
    assert {u: r.rule for u, r in got.items()} == {u: rule for u, (_, rule) in urls.items()}
    assert all(got[u].verdict == verdict for u, (verdict, _) in urls.items() if verdict)
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert url_filter.judge(df.limit(0), url_filter.RULES).collect() == []


def test_addresses_without_a_rule_follow_their_like(spark):
    pages = lambda sites: [(f"http://{s}{i}.net/{p}/{i}",) for s, p in sites for i in range(30)]
    labelled = spark.createDataFrame(pages([("casino", "win"), ("library", "books")]), "url string").withColumn("verdict", F.when(F.col("url").contains("casino"), "block").otherwise("allow"))
    unseen = spark.createDataFrame([("http://casino99.net/win/x",), ("http://library77.net/books/y",)], "url string")
    assert [r.verdict for r in url_filter.judge(unseen, {"org/": "allow"}, labelled).collect()] == ["block", "allow"]


def test_addresses_are_judged_after_an_observed_query(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    urls = spark.createDataFrame([("http://a.org/x",), ("http://b.net/y",)], "url string")
    assert seen.get == {"n": 3} and url_filter.judge(urls, {"org/": "allow"}).count() == len(url_filter.judge(urls, {"org/": "allow"}).collect())


def test_archives_return_every_payload(spark, scratch):
    """Payloads hold whole records themselves; large equal ones are stored once."""
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    large = "é" * 600
    pages = [(1, "http://a/\r\nx", inner * 3), (2, None, None), (3, "u", large), (4, "u", large), (5, "u", "WARC/1.1\r\n"), (None, "u", large), (6, "u", "small"), (7, "u", "small")]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1), f"{scratch}/archives")
    records = {r.id: (r.type, bytes(r.payload).decode(), r.refers_to) for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    expected = {name(i): ("response", p or "", None) for i, _, p in pages}
    expected |= {name(i): ("revisit", "", name(4)) for i in (3, None)}
    assert records == expected


def test_long_address_hides_no_page(spark, scratch):
    """The address is made up for the test."""
    pages = [(1, "u", "first"), (2, "data:text/html," + "x" * 100_000, "second"), (3, "u", "third")]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1), f"{scratch}/archives")
    assert sorted((r.uri, bytes(r.payload).decode()) for r in warc.read_archives(spark, f"{scratch}/archives").collect()) == sorted(p[1:] for p in pages)


def test_large_pages_share_an_archive_with_few(spark, scratch, monkeypatch):
    pages = [(i, "u", f"{i:03}" * 100_000) for i in range(40)] + [(i, "u", "small") for i in range(40, 60)]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1), f"{scratch}/archives")
    archives = [gzip.decompress(p.read_bytes()) for p in Path(scratch, "archives").glob("*.gz")]
    assert max(map(len, archives)) < 17 * 300_000
    monkeypatch.setattr(warc, "BATCH_BYTES", 1_000_000)
    batches = list(warc.read_records(iter([pa.record_batch({"content": pa.array(archives, pa.binary())})])))
    assert max(b["payload"].nbytes for b in batches) < 1_400_000
    assert sorted(p.decode() for b in batches for p in b["payload"].to_pylist()) == sorted(p for _, _, p in pages)
