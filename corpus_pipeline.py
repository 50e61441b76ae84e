"""Prepare a document corpus for language-model training.

Five stages run in order over the whole ``documents`` table. Each one reads
what its predecessor wrote:

1. language: documents without a recognisable language go;
2. near duplicates: one document of each group of near-duplicates stays;
3. benchmarks: documents that repeat benchmark passages go;
4. personal data: e-mail and IP addresses, card and phone numbers are replaced;
5. tokens: texts become token ids, and are decoded again as proof.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import bpe, decontaminate, language_id, ngram_join, pii
from kiln.llm.tables import read_table
from kiln.session import new_work_dir

#: A language is recognised when it is likelier than all others together.
LEAST_SCORE = 0.5

#: A text that takes this many bits per byte in its likeliest language is in none that was learned.
CHANCE_BITS = 8


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has letters and one clearly likeliest language that describes it better than chance."""
    found = language_id.identify(docs, language_id.train(docs))
    kept = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE) & (F.col("bits_per_byte") < CHANCE_BITS)
    return found.filter(kept).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with any benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return pii.redact(docs, pii.train(docs)).withColumn("n_chars", F.length("text").cast("long"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids and count; ``text`` is what the ids decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", recognised_language),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
