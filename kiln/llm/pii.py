"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find the plain forms. A semi-Markov conditional random field
finds others, such as a card number with a wrong check digit or a phone number
without its country code. It looks at clusters of words around digits or an @
sign, gives every run of up to MAX_WORDS words there a score for each type from
features of the whole run, and chooses boundaries and types together by dynamic
programming. Everything else in a text is never scored, so the cost is that of
one search for such characters.

The field is trained on a bounded sample of clusters from the same corpus,
labelled by the fixed patterns. Its features are about shape, not the patterns
themselves, so it carries over to near forms.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# An address is searched from its @ sign, so a long run of letters is read once.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TRIGGER = re.compile(r"[0-9@]")
WORD = re.compile(r"[^ \t-\r]+")
OUTER = ".,;:!?\"'<>[]{}|#*&$%="

#: Longest candidate, in words.
MAX_WORDS = 5

#: Clusters of words learned from, their most words (longer ones are learned from in parts), and the documents they are looked for in.
TRAINING_CLUSTERS = 2_000
TRAINING_WORDS = 20
TRAINING_DOCUMENTS = 20_000

#: The field adds a span only where it beats "no personal data" by this much, in natural logarithms.
MARGIN = 3.0

SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses that don't overlap."""
    done = 0
    for m in EMAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all plain forms; matches that fail their check are dropped, not searched again."""
    found = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15] if "+" in text else []
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


Word = tuple[int, int]


def clusters(text: str) -> Iterator[list[Word]]:
    """Runs of neighbouring words that hold a digit or @, as places without outer punctuation."""
    at = 0
    run: list[Word] = []
    while trigger := TRIGGER.search(text, at):
        start = trigger.start()
        low = max(at, start - 256)
        while start > low and not text[start - 1].isspace():
            start -= 1
        word = WORD.match(text, start)
        end = word.end()
        at = end
        bare = text[start:end]
        left = len(bare) - len(bare.lstrip(OUTER))
        place = (start + left, start + max(left, len(bare.rstrip(OUTER))))
        if run and text[run[-1][1] : place[0]].strip(" "):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def features(span: str, words: int) -> list[str]:
    """What the whole span looks like."""
    digits = digits_of(span)
    rest = {c for c in span if not c.isalnum()}
    letters = any(c.isalpha() for c in span)
    shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d_]+", "a", span))
    return [
        "bias", f"words={words}", f"digits={min(len(digits), 20)}", f"letters={letters}", f"at={span.count('@')}",
        f"marks={''.join(sorted(rest))}", f"dots={min(span.count('.'), 4)}", f"starts={span[:1] if not span[:1].isalnum() else 'a'}",
        f"shape={shape[:16]}", f"long={len(digits) >= 13}/{letters}/{'.' in rest}",
    ]


class SpanField:
    """Semi-Markov conditional random field over the words of a cluster."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = {}

    def score(self, kind: str, names: list[str]) -> float:
        return sum(self.weights.get((kind, n), 0.0) for n in names)

    def kinds(self, names: list[str], words: int) -> list[tuple[str, float]]:
        """Scored types of a candidate; a single word may also be nothing, with score 0."""
        return [(k, self.score(k, names)) for k in KINDS] + [("", 0.0)] * (words == 1)

    def segments(self, text: str, run: list[Word]) -> dict[tuple[int, int], list[str]]:
        return {(i, j): features(text[run[i][0] : run[j - 1][1]], j - i) for i in range(len(run)) for j in range(i + 1, min(len(run), i + MAX_WORDS) + 1)}

    def fit(self, examples: list[tuple[str, list[Word], list[tuple[str, int, int]]]], rounds: int = 30, rate: float = 0.5, decay: float = 1e-3) -> None:
        """Adaptive gradient ascent on the log-likelihood of the labelled segmentations."""
        prepared = [(len(run), self.segments(text, run), gold) for text, run, gold in examples]
        squares: dict[tuple[str, str], float] = {}
        for _ in range(rounds):
            for n, segments, gold in prepared:
                options = {s: self.kinds(names, s[1] - s[0]) for s, names in segments.items()}
                ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[i] + v for i in range(max(0, j - MAX_WORDS), j) for _, v in options[i, j]])
                for i in range(n - 1, -1, -1):
                    behind[i] = np.logaddexp.reduce([behind[j] + v for j in range(i + 1, min(n, i + MAX_WORDS) + 1) for _, v in options[i, j]])
                step: dict[tuple[str, str], float] = {}
                for (i, j), kinds in options.items():
                    for kind, value in kinds[: len(KINDS)]:
                        error = ((kind, i, j) in gold) - math.exp(ahead[i] + value + behind[j] - ahead[n])
                        if abs(error) > 1e-4:
                            for name in segments[i, j]:
                                step[kind, name] = step.get((kind, name), 0.0) + error
                for key, g in step.items():
                    g -= decay * self.weights.get(key, 0.0)
                    squares[key] = squares.get(key, 0.0) + g * g
                    self.weights[key] = self.weights.get(key, 0.0) + rate * g / (1e-6 + math.sqrt(squares[key]))

    def best(self, text: str, run: list[Word]) -> list[tuple[str, int, int]]:
        """The best segmentation's typed spans that beat "nothing" by the margin."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for j in range(1, len(run) + 1):
            options = {i: self.kinds(features(text[run[i][0] : run[j - 1][1]], j - i), j - i) for i in range(max(0, j - MAX_WORDS), j)}
            best.append(max((best[i][0] + v - MARGIN * bool(k), i, k) for i, kinds in options.items() for k, v in kinds))
        out, j = [], len(run)
        while j:
            _, i, kind = best[j]
            if kind:
                out.append((kind, run[i][0], run[j - 1][1]))
            j = i
        return out[::-1]


def labelled_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clusters of words in the texts, each as its own text."""
    for batch in batches:
        found = []
        for t in batch["text"]:
            text = t.as_py()
            parts = [run[i : i + TRAINING_WORDS] for run in clusters(text) for i in range(0, len(run), TRAINING_WORDS)]
            found += [text[part[0][0] : part[-1][1]] for part in parts if part[-1][1] - part[0][0] < 200]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["cluster"])


def train(df: DataFrame, text: str = "text") -> SpanField:
    """Fit a field on at most TRAINING_CLUSTERS distinct clusters from about TRAINING_DOCUMENTS texts, both chosen by hash."""
    texts = df.select(F.col(text).alias("text")).filter(F.col("text").isNotNull())
    share = min(1.0, TRAINING_DOCUMENTS / max(1, texts.count()))
    chosen = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.mapInArrow(labelled_clusters, "cluster string").distinct().orderBy(F.xxhash64("cluster"), "cluster").limit(TRAINING_CLUSTERS).collect()
    examples = []
    for (cluster,) in rows:
        for run in clusters(cluster):
            starts, ends = {w[0]: i for i, w in enumerate(run)}, {w[1]: i + 1 for i, w in enumerate(run)}
            gold = [(k, starts[a], ends[b]) for k, a, b in base_spans(cluster) if a in starts and b in ends and ends[b] - starts[a] <= MAX_WORDS]
            examples.append((cluster, run, gold))
    field = SpanField()
    field.fit(examples)
    return field


def find_personal_data(df: DataFrame, field: SpanField, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add column ``out``: all spans by start, then kind, in code points with the end exclusive.

    ``base`` marks spans of the fixed patterns; the field's own spans never
    overlap those. NULL and texts without personal data give an empty array.
    A column already named ``out`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(field)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            rows = []
            for t in texts:
                body = t.as_py() or ""
                if not TRIGGER.search(body):
                    rows.append([])
                    continue
                base = base_spans(body)
                spans = [(*s, True) for s in base]
                starts, reach = [s[1] for s in base], list(accumulate((s[2] for s in base), max, initial=0))
                for run in clusters(body):
                    spans += [(*s, False) for s in model.best(body, run) if reach[bisect_left(starts, s[2])] <= s[1]]
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([dict(zip(("kind", "start", "end", "base"), s)) for s in spans])
            yield pa.array(rows, pa.list_(span))

    return df.withColumn(out, found(F.col(text)))


def redact(df: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """Replace each span of personal data in column ``text`` by its kind in angle brackets; overlapping spans become one."""
    spans = "_spans_" + "_".join(df.columns)
    body, rest = F.col(text), F.col(spans)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(
        F.struct(
            F.when(s["start"] < acc["at"], acc["done"]).otherwise(
                F.concat(acc["done"], F.substring(body, acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">"))
            ).alias("done"),
            s["end"].alias("at"),
        )
    )
    end = lambda acc: F.concat(acc["done"], F.substring(body, acc["at"] + 1, F.length(body)))
    clean = F.when(F.size(rest) > 0, F.aggregate(rest, start, step, end)).otherwise(body)
    return find_personal_data(df, field, text, spans).withColumn(text, clean).drop(spans)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of ``documents``.

    One row per document: doc_id, the number of plain forms of each kind,
    base_sha256 (digest of their kind:start:end list) and spans (the same list
    with what the trained field adds).
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train(documents)).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda s: s["base"])
    counts = [(F.size(base) - F.size(F.array_remove(F.transform(base, lambda s: s["kind"]), k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
