"""Allow or block pages by their address.

Rules name a host and the start of a path. Addresses that no rule covers are
judged by logistic regression on hashed character n-grams of host and path,
trained from a small table of addresses with known verdicts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table
from kiln.session import new_work_dir

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Most distinct addresses learned from, and the number of features their n-grams are hashed to.
TRAINING_ADDRESSES = 5_000
FEATURES = 1 << 14

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``, both empty for NULL and for addresses without ``://``."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return df.withColumns({"host": F.translate(parts(1), UPPER, LOWER), "path": parts(2)})


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that covers ``host`` or a domain above it and the start of ``path``, or NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        covered = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        out = F.when(covered & F.startswith("path", F.lit(slash + path)), rule).otherwise(out)
    return out


def character_grams(column: str, n: int) -> Column:
    """All runs of ``n`` characters, marked with the column they come from; the ends of the text are marked too."""
    text = F.concat(F.lit("^"), F.col(column), F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(column + ":"), F.substring(text, i, F.lit(n))))


def with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn("grams", F.concat(*[character_grams(c, n) for c in ("host", "path") for n in (3, 4)]))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the regression on rows with ``host``, ``path`` and ``verdict``; None if there are none.

    Of a larger table, TRAINING_ADDRESSES distinct addresses chosen by a hash are used.
    """
    rows = labelled.select("host", "path", "verdict").distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_ADDRESSES)
    rows = with_grams(rows).select("grams", (F.col("verdict") == "block").cast("double").alias("label")).checkpoint()
    if rows.isEmpty():
        return None
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(maxIter=25, regParam=0.01, probabilityCol="chances", predictionCol="blocked")
    # A fitted model holds on to its session, which can't be sent to tasks once a write was observed; a loaded one doesn't.
    path = f"{new_work_dir(labelled.sparkSession, 'url_filter')}/model"
    PipelineModel([hashing, regression.fit(hashing.transform(rows).coalesce(1))]).save(path)
    return PipelineModel.load(path)


def judge(df: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block), replacing columns of these names.

    ``labelled`` has addresses in column ``url`` and their ``verdict``; by
    default, the rows of ``df`` that a rule covers teach the regression. With
    nothing to learn from, addresses that no rule covers are allowed.
    """
    parts = with_parts(df.select(F.col(url).alias("url"))).withColumn("rule", fitting_rule(rules))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    known = parts.filter(F.col("rule").isNotNull()).withColumn("verdict", by_rule) if labelled is None else with_parts(labelled)
    model = train(known)
    marked = with_parts(df, url).withColumn("rule", fitting_rule(rules))
    if model is None:
        return marked.withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))
    kept = F.struct(*[F.col(c) for c in marked.columns]).alias("kept")
    guessed = model.transform(with_grams(marked.select(kept, "host", "path")))
    guess = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("kept.rule"))
    judged = guessed.select("kept", F.coalesce(rule, guess).alias("judged"))
    columns = [F.col("kept")[c].alias(c) for c in marked.columns if c != "verdict"]
    return judged.select(*columns, F.col("judged").alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every address of ``pages``: page_id, host, path, the rule that fits (or NULL) and verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
