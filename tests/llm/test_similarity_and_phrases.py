"""Near-duplicates by MinHash, connected groups, collocations and vector codes against brute force on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import linked_groups, minhash_join, ngram_join, phrases, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def written(spark, scratch, name, rows, schema):
    """The rows as a delivered table; returns the folder that holds it."""
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def near_copies(seed: int, count: int) -> list[str]:
    """Copies of one text with a few words changed, some of them linked only through others."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(100)]
    out = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(100)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


def components_of(sets: dict[int, frozenset]) -> dict[int, int]:
    """The smallest key that links of 80 percent of all shingles lead to, comparing all pairs."""
    least = {k: k for k in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        before = dict(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def shingles_of(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset([tuple(words)] if words else [])


def test_near_duplicate_components(spark, scratch, monkeypatch):
    """Also when groups are dealt to many blocks and links are joined by several tasks."""
    texts = [*near_copies(1, 70), *near_copies(2, 1), None, "", " \n", "One", "one", "one two", "ONE two", "É two", "é two", "a a a a", "a a", "long " * 30000, "long long"]
    folder = written(spark, scratch, "documents", [(i, t, "x") for i, t in enumerate(texts)], "doc_id LONG, text STRING, size STRING")
    sets = {i: shingles_of(t) for i, t in enumerate(texts)}
    expected = {i: (len(sets[i]), c, c == i) for i, c in components_of(sets).items()}
    found = lambda: {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_join.near_duplicate_components(spark, folder).collect()}
    assert found() == expected
    monkeypatch.setattr(minhash_join, "TEXTS", 8)
    monkeypatch.setattr(minhash_join, "SIGNATURES", 16)
    monkeypatch.setattr(linked_groups, "PIVOTS", 2)
    monkeypatch.setattr(linked_groups, "LINKS", 10)
    assert found() == expected


def test_no_documents_have_no_duplicates(spark):
    empty = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert minhash_join.near_duplicate_sets(empty).collect() == []
    assert phrases.collocations(empty.withColumn("lang", F.lit("en"))).collect() == []


def test_signatures_miss_almost_no_pair():
    assert minhash_join.least_matches(32, 80, 1e-6) == 13 and minhash_join.least_matches(4, 80, 1e-6) == 1


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Classes and numbers of links are those of comparing all pairs when a bucket takes many blocks."""
    texts = near_copies(3, 90)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    sets = {i: frozenset(zip(*[t.split()[k:] for k in range(5)])) for i, t in enumerate(texts)}
    monkeypatch.setattr(ngram_join, "BLOCK", 10)
    monkeypatch.setattr(linked_groups, "PIVOTS", 2)
    found = ngram_join.near_duplicates(df).collect()
    assert {r.doc_id: r.class_id for r in found} == components_of(sets)
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    assert {r.doc_id: r.links for r in found} == {i: len({texts[j] for j in sets if texts[j] != texts[i] and alike(sets[i], sets[j])}) for i in sets}


def best_phrases(rows, least=10, best=2000):
    counts, words_in = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            longer = [f[q] for q in f if len(q) == 3 and len(phrase) == 2 and phrase in (q[:2], q[1:]) and f[q] >= least]
            if len(phrase) == 1 or a < least or any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words_in[lang], -score))
    return out


@pytest.mark.parametrize("held", [1 << 20, 50])
def test_collocations(spark, scratch, monkeypatch, held):
    """Whether a task counts everything at once or a few words at a time, and for breaks, tabs, repeats and NULLs."""
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "TEXTS", 1)
    rng = random.Random(4)
    word = lambda: rng.choice(["New", "york", "city", "a", "b", "ß", "É", "a.b", "new\tyork", "x,\x0by", "c\xa0d", "\x0c"])
    rows = [(" ".join(word() for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("  ", "fr"), ("a b " * 5000, "en")]
    folder = written(spark, scratch, "documents", [(*r, 1) for r in rows], "text STRING, lang STRING, count INT")
    found = {tuple(r) for r in phrases.document_collocations(spark, folder).collect()}
    assert found == best_phrases(rows) and len(found) > 50


def coded_by_comparing_all(vectors: np.ndarray, entries: int, rounds: int):
    books = vectors[:entries].reshape(-1, 4, vectors.shape[1] // 4).swapaxes(0, 1).copy()
    parts = vectors.reshape(len(vectors), 4, -1).swapaxes(0, 1)

    def nearest():
        away = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2)

    for _ in range(rounds):
        chosen, _ = nearest()
        for k in range(4):
            for e in set(chosen[k].tolist()):
                books[k, e] = parts[k][chosen[k] == e].sum(axis=0) // (chosen[k] == e).sum()
    chosen, away = nearest()
    return chosen.T.tolist(), away.sum(axis=0).tolist(), books


@pytest.mark.parametrize("reach", [3, 40000])
def test_vector_codes(spark, reach):
    """Equal to comparing every part with every entry, with many ties, and beyond the whole numbers that doubles hold."""
    rng = np.random.default_rng(6)
    whole = rng.integers(-reach, reach, (300, 8)) * (1 if reach < 10 else 1024)
    rows = [(i, (v / 1024).tolist(), "x") for i, v in enumerate(whole)]
    odd = [(-1, None, "x"), (-2, [float("nan")] * 8, "x"), (-3, [None] * 8, "x"), (-4, [float("inf")] * 8, "x"), (-5, [], "x"), (-6, [1.0] * 7, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<DOUBLE>, code STRING")
    coded, books = vector_codes.encode_vectors(df, entries=20, rounds=3)
    found = sorted((r.vec_id, r.code, r.error) for r in coded.collect())
    codes, errors, expected = coded_by_comparing_all(whole, 20, 3)
    assert books.tolist() == expected.tolist()
    assert found == [(i, codes[i], errors[i]) for i in range(300)]


def test_registered_codes(spark, scratch):
    rows = [(i, [i / 7 % 1, -i / 5 % 1, 0.25, i / 3 % 1], i % 3 or None) for i in range(40)]
    folder = written(spark, scratch, "embeddings", rows, "vec_id LONG, embedding ARRAY<FLOAT>, label INT")
    found = vector_codes.embedding_codes(spark, folder).collect()
    whole = np.floor(np.array([np.float32(r[1]) for r in rows], np.float64) * 1024).astype(np.int64)
    codes, errors, books = coded_by_comparing_all(whole, 256, 4)
    assert {r.vec_id: (r.code, r.error) for r in found} == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(40)}
    assert {r.label_error for r in found} == {sum(errors[i] for i in range(40) if i % 3 == k) for k in range(3)}
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    coded, empty = vector_codes.encode_vectors(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>"))
    assert coded.collect() == [] and empty.size == 0
