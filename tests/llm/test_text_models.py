"""Tokens, languages and personal data: exact round trips, held-out accuracy and plain patterns."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kiln.llm import bpe, language_id, pii

ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tab\t\n new \r\n\r\n line", "x<|endoftext|> y<|endoftext|>", "\x1c a \x1cb", "it's we'll 12 ½ ٣", "é́ 😀 日本語 テスト",
    "a\x85 b \xa0c", "ab" * 3000, "word " * 500,
]


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD_TEXTS)], "id int, text string, ids string")
    rows = bpe.decode(bpe.encode(df, path), path, text="back").orderBy("id").collect()
    assert [list(r.ids) for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert [r.back for r in rows] == [t or "" for t in ODD_TEXTS]


def _sentences(seed: int) -> list[tuple[str, str]]:
    """Invented sentences in two made-up languages."""
    pick = random.Random(seed)
    syllables = {"north": ["ska", "fjo", "rund", "heim", "tor"], "south": ["ali", "ora", "mente", "ciu", "bella"]}
    return [(k, " ".join("".join(pick.choices(s, k=3)) for _ in range(8))) for k, s in syllables.items() for _ in range(40)]


def test_languages_of_unseen_texts(spark):
    trees = language_id.train(spark.createDataFrame([*_sentences(1), ("north", None), (None, "x")], "lang string, text string"))
    unseen = _sentences(2)
    rows = language_id.identify(spark.createDataFrame([*unseen, (None, None), (None, "12 !"), (None, "")], "lang string, text string"), trees).collect()
    assert [r.lang_pred for r in rows] == [k for k, _ in unseen] + ["und"] * 3
    assert all(0.99 < r.score <= 1 for r in rows[:-3])


def test_texts_in_no_learned_language_go(spark):
    """The encoded text is random and made up for the test."""
    encoded = "".join(random.Random(3).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=400))
    docs = spark.createDataFrame([*_sentences(1), (None, encoded), (None, "Все люди рождаются свободными"), (None, "12 !")], "lang string, text string")
    kept = corpus_pipeline.recognised_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted(_sentences(1))


def test_code_lengths_are_a_distribution():
    counts = {"x": {97 << 16 | 98 << 8 | 99: 3, 98: 2, 97: 1, 98 << 8 | 97: 4}}
    trees = language_id.ContextTrees.from_counts(counts)
    for before in (b"", b"a", b"ab", b"zz"):
        chances = [2 ** -(trees.code_lengths(before + bytes([b])) - trees.code_lengths(before))[0] for b in range(256)]
        assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_no_labelled_text(spark):
    empty = spark.createDataFrame([(None, "text")], "lang string, text string")
    assert language_id.identify(empty, language_id.train(empty)).first().lang_pred == "und"


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            found += [(kind, *m.span())] * valid
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_plain_forms_in_random_text():
    pick = random.Random(4)
    for _ in range(20_000):
        text = "".join(pick.choices("ab@.. +--0127 12)(", k=pick.randint(0, 60)))
        assert pii.base_spans(text) == _plain_spans(text)


def test_personal_data_is_replaced(spark):
    """All addresses and numbers are invented."""
    pick = random.Random(6)
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    lines = [f"write to {number(3)}.x@mail.example.com or +1 ({number(3)}) 555-{number(4)} from {pick.randint(1, 255)}.2.3.4 in {pick.randint(1900, 2000)}" for _ in range(60)]
    field = pii.train(spark.createDataFrame([(t,) for t in lines], "text string"))
    texts = ["mail a.b@example.org, or +1 (509) 555-6973!", None, "", "nothing in 1999", "9" * 5000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, personal_data int")
    assert [r.text for r in pii.redact(df, field).orderBy("id").collect()] == ["mail <email>, or <phone>!", *texts[1:]]


def test_card_number_far_into_a_line_of_numbers(spark):
    """The card number is invented and has a wrong check digit, so only the field can find it."""
    field = pii.SpanField()
    field.weights["card", "digits=16"] = 10.0
    texts = ["7 " * before + "4111 1111 1111 1112" + " 7" * 30 for before in range(10, 50)]
    rows = pii.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), field).collect()
    assert [[tuple(s) for s in r.personal_data] for r in rows] == [[("card", t.index("4"), t.index("4") + 19, False)] for t in texts]
