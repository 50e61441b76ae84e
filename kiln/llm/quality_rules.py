"""Quality rules as a short-circuit cascade.

A document is dropped by the first rule that rejects it, and later rules are
not evaluated for it. The rules therefore run in the order that saves most:
each one's cost and share of rejected rows are measured on a sample, and the
rules with the most rejections per second come first. The order changes the
time taken, never which documents stay.

Everything is a Spark SQL expression over the row itself: no shuffle, no
Python.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table

#: Rows that costs and rejections are measured on, at most about.
SAMPLE_ROWS = 2_000

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass
class MeasuredRule:
    name: str
    rejects: Column
    seconds: float
    rejected: float

    @property
    def gain(self) -> float:
        """Share of rows rejected per second of work."""
        return self.rejected / max(self.seconds, 1e-6)


def removed_characters(text: Column, characters: str) -> Column:
    """How many of the characters a text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_rules(text: str, words: str = "n_words") -> dict[str, Column]:
    """Conditions that reject a text; ``words`` names the column with its word count."""
    body, n = F.coalesce(F.col(text), F.lit("")), F.col(words)
    characters = F.length(body) - removed_characters(body, SPACE)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "few words": n < 50,
        "odd word length": (characters < 2 * n) | (characters > 15 * n),
        "symbols": removed_characters(body, SYMBOLS) > 0.1 * n,
        "repeated lines": F.size(lines) - F.size(F.array_distinct(lines)) > 0.3 * F.size(lines),
        "few letters": F.length(F.regexp_replace(body, r"\P{L}+", "")) < 0.6 * characters,
        "capitals": F.length(F.regexp_replace(body, r"\P{Lu}+", "")) > 0.5 * characters,
    }


def measure(df: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[MeasuredRule]:
    """Cost and rejections of every rule on a sample, best gain first."""
    rows = df.count()
    sample = df.sample(min(1.0, sample_rows / max(1, rows)), seed=1).checkpoint()
    measured = []
    for name, rejects in {"": F.lit(False), **rules}.items():
        check = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int")))
        check.first()  # compiles the rule, so that only its work is timed
        started = time.perf_counter()
        share = check.first()[0]
        measured.append(MeasuredRule(name, rejects, time.perf_counter() - started, share or 0.0))
    overhead, *measured = measured
    for rule in measured:
        rule.seconds -= overhead.seconds
    return sorted(measured, key=lambda r: -r.gain)


def cascade(rules: list[MeasuredRule]) -> Column:
    """The name of the first rule that rejects a row, or NULL; later rules are not evaluated."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.rejects, rule.name).otherwise(out)
    return out


def screen(df: DataFrame, rules: dict[str, Column], out: str = "rejected_by") -> DataFrame:
    """Add column ``out``: the rule that rejects each row, or NULL for rows that pass.

    A rule whose condition is NULL does not reject. A column already named
    ``out`` is replaced.
    """
    return df.withColumn(out, cascade(measure(df, rules)))


def repeated_run_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add column ``out``: words inside any run of three words that the array ``words`` has twice or more."""
    own = "_" + "_".join(df.columns)
    hashes, runs, places = f"_h{own}", f"_r{own}", f"_p{own}"
    h, r, p = F.col(hashes), F.col(runs), F.col(places)
    last = F.size(hashes) - 2
    return (
        df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(runs, F.when(last > 1, F.transform(F.slice(h, 1, F.greatest(last, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))))
        .withColumn(runs, F.when(F.size(F.array_distinct(r)) < F.size(r), F.sort_array(F.transform(r, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))))
        .withColumn(places, F.transform(F.filter(r, lambda x, i: (x["run"] == F.get(r, i - 1)["run"]) | (x["run"] == F.get(r, i + 1)["run"])), lambda x: x["at"]))
        .withColumn(out, F.coalesce(F.size(F.array_distinct(F.flatten(F.transform(p, lambda i: F.array(i, i + 1, i + 2))))), F.lit(0)).cast("long"))
        .drop(hashes, runs, places)
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it.

    One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    three-word runs that occur twice or more), base_failed (under 50 words, or
    over half of them in such runs), kept, and the rule that rejected it. A
    NULL text has no words.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    split = documents.withColumn("words", F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != ""))
    counted = repeated_run_words(split, "words", "n_repeat_words").withColumn("n_words", F.size("words").cast("long"))
    short = documents.withColumn("n_words", F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")))
    rules = measure(short, text_rules("text"))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id",
        "n_words",
        (F.length(text) - removed_characters(text, SPACE)).cast("long").alias("word_chars"),
        removed_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, "base").otherwise(cascade(rules)).alias("rejected_by"),
    ).withColumn("kept", F.col("rejected_by").isNull())
