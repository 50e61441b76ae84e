"""Substring removal, decontamination and the similarity join against brute force on invented texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kiln.llm import decontaminate, ngram_join, substring_dedup
from kiln.llm.components import components


def _passages(seed: int, count: int, length: int, vocabulary: int) -> list[list[str]]:
    pick = random.Random(seed)
    return [[f"w{pick.randint(0, vocabulary)}" for _ in range(length)] for _ in range(count)]


def _corpus() -> list[tuple[int | None, str | None]]:
    """Texts glued from shared passages, with NULLs, repeated keys, repeated words and an empty text."""
    pick, passages = random.Random(5), _passages(1, 4, 120, 30)
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(150):
        words: list[str] = []
        for _ in range(pick.randint(1, 4)):
            start = pick.randint(0, 60)
            words += pick.choice(passages)[start : start + pick.randint(40, 70)] + [str(pick.randint(0, 5))] * pick.randint(0, 2)
        rows.append((pick.choice([None, *range(120)]), " ".join(words)))
    return [*rows, rows[0], (5, "a " * 300), (6, "a " * 70), (7, None), (8, "")]


def _without_repeats(rows):
    first: dict[tuple, int] = {}
    windows = lambda text: [tuple(text.split()[i : i + 50]) for i in range(len(text.split()) - 49)]
    for key, text in rows:
        for window in windows(text or "") if key is not None else ():
            first[window] = min(first.get(window, key), key)
    out = []
    for key, text in rows:
        gone = {i + k for i, w in enumerate(windows(text or "")) if key is not None and first[w] < key for k in range(50)}
        words = (text or "").split()
        out.append((key, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(map(repr, out))


@pytest.mark.parametrize("shard", [substring_dedup.SHARD, 3])
def test_repeats_are_removed(spark, monkeypatch, shard):
    """Equal results from suffix automata and, with tiny shards, from the join for crowded anchors."""
    monkeypatch.setattr(substring_dedup, "SHARD", shard)
    rows = _corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit(1)).repartition(3)
    got = substring_dedup.remove_repeats(df).select("doc_id", "text", "n_words", "n_removed").collect()
    assert sorted(repr(tuple(r)) for r in got) == _without_repeats(rows)


def test_repeats_of_an_empty_table(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_longest_matches(spark):
    item = "One two three, four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, "...")], "item_id long, text string")
    texts = [("x y " + item.upper() + " z",), ("two three four five six seven eight nine ten",), ("a short ONE; short",), (None,), ("",)]
    df = spark.createDataFrame(texts, "text string").withColumn("item_id", F.lit("kept"))
    found = {r.text: r.contamination for r in decontaminate.find_matches(df, benchmark).collect()}
    matches = {t: [tuple(m) for m in c.matches] for t, c in found.items()}
    assert matches == {texts[0][0]: [("1", 0, 2, 12)], texts[1][0]: [], texts[2][0]: [("2", 0, 1, 2)], None: [], "": []}
    assert found[texts[0][0]].n_words == 15
    assert decontaminate.remove_contaminated(df, benchmark).count() == 3
    assert decontaminate.remove_contaminated(df, benchmark.limit(0)).count() == 5


def test_large_benchmark_is_matched_in_parts(spark, monkeypatch):
    items = [(i, " ".join(words)) for i, words in enumerate(_passages(9, 7, 30, 10**6))] + [(7, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(f"{items[a][1]} between {items[b][1]}",) for a in range(7) for b in range(7)] + [("clean",), (None,)]
    df = spark.createDataFrame(texts, "text string")
    whole = sorted(map(repr, decontaminate.find_matches(df, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 600)
    assert len(list(decontaminate.benchmark_parts(benchmark.select("item_id", F.col("text").alias("item"))))) > 2
    assert sorted(map(repr, decontaminate.find_matches(df, benchmark).collect())) == whole
    assert decontaminate.remove_contaminated(df, benchmark).count() == 2


def _near_copies() -> list[tuple[int | None, str | None]]:
    pick, rows = random.Random(2), []
    for base in _passages(3, 12, 150, 5000):
        for _ in range(6):
            words = list(base)
            for _ in range(pick.randint(0, 5)):
                words[pick.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words)))
    return [*rows, rows[3], (900, rows[0][1]), (901, None), (902, " \n "), (903, "one two"), (904, "one two"), (None, "no key")]


def _links(rows):
    texts = sorted({t for _, t in rows if t and t.split()})
    runs = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    sets = [runs(t.split()) for t in texts]
    links = {t: [u for u, b in zip(texts, sets) if u != t and len(a & b) >= 0.8 * len(a | b)] for t, a in zip(texts, sets)}
    group = {t: t for t in texts}
    for _ in texts:
        group = {t: min([group[t], *(group[u] for u in links[t])]) for t in texts}
    return links, group


@pytest.mark.parametrize(("split_above", "block"), [(ngram_join.SPLIT_ABOVE, ngram_join.BLOCK), (100, 2)])
def test_near_duplicates(spark, monkeypatch, split_above, block):
    """Links and classes equal brute force, also when buckets and clusters are larger than a block."""
    monkeypatch.setattr(ngram_join, "SPLIT_ABOVE", split_above)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = _near_copies()
    links, group = _links(rows)
    keys = {g: min((k for k, t in rows if t in group and group[t] == g and k is not None), default=None) for g in group.values()}
    expected = [(k, keys[group[t]] if t in group else k, len(links.get(t, ()))) for k, t in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit("own"))
    got = ngram_join.near_duplicates(df).select("doc_id", "class_id", "links").collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(map(repr, expected))
    kept = ngram_join.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert kept.count() == len(set(group.values())) + 2


def test_recall_where_every_bucket_is_split(spark, monkeypatch):
    """Pairs exactly at the threshold: of nine runs of words each, eight are shared."""
    monkeypatch.setattr(ngram_join, "SPLIT_ABOVE", 1)
    texts = [(" ".join([*words, end]),) for words in _passages(8, 3000, 12, 10**9) for end in ("left", "right")]
    linked = ngram_join.linked_texts(spark.createDataFrame(texts, "text string").withColumn("doc_id", F.lit(1))).filter("links = 1").count()
    assert linked >= ngram_join.RECALL * len(texts)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
