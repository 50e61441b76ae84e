"""Byte-pair encoding and decoding with a given byte-level vocabulary.

A piece of text (a word with its leading space, a number, a run of
punctuation) starts as single bytes. A segment tree holds the merge rank of
every adjacent pair; its root is the leftmost pair of lowest rank. That pair
merges, the three pairs it touches are updated in logarithmic time, and this
repeats until no pair is mergeable. A run of a million letters therefore
costs n log n steps, not n squared.

Both directions run on Arrow batches with no shuffle. The vocabulary is read
once by the caller's process and shipped to the tasks; its size is that of the
tokenizer file, which does not depend on the data.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.tables import read_table

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORD_STARTS = regex.compile(r" (?=\S)")
SPACE_RUN = regex.compile(r" (?:\s|\Z)")

#: Words whose ids a task remembers. Later words are encoded each time they occur; ids never depend on this.
REMEMBERED_WORDS = 200_000

#: Pieces up to this many bytes are merged together in one array.
SHORT = 64

#: Characters of text whose words are held at once.
STRETCH = 1 << 19

#: Rows whose results are held at once.
ROWS = 500

NO_PAIR = 1 << 62
PLACE = (1 << 32) - 1


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids, merge ranks and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        symbols = byte_symbols()
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.width = max([*ids.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * self.width
        for token, i in ids.items():
            self.bytes_of[i] = bytes(symbols[c] for c in token if c in symbols)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.byte_ids = [0] * 256
        for symbol, b in symbols.items():
            self.byte_ids[b] = ids[symbol]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] * self.width + ids[right]] = rank
            self.merged.append(ids[left + right])


class Encoder:
    """Encodes texts with one vocabulary, remembering the ids of words already met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        pairs = np.fromiter(vocabulary.ranks, np.int64, len(vocabulary.ranks))
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.fromiter(vocabulary.ranks.values(), np.int64, len(pairs))[order], 0)
        self.merged = np.array(vocabulary.merged, np.int64)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def merge(self, piece: bytes) -> bytes:
        """Packed token ids of one piece of any length."""
        v = self.vocabulary
        ranks, merged, width = v.ranks, v.merged, v.width
        ids = [v.byte_ids[b] for b in piece]
        n = len(ids)
        size = 1 << max(0, (n - 2).bit_length())
        tree = [NO_PAIR] * (2 * size)
        for i in range(n - 1):
            rank = ranks.get(ids[i] * width + ids[i + 1])
            if rank is not None:
                tree[size + i] = rank << 32 | i
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != NO_PAIR:
            i = tree[1] & PLACE
            gone = after[i]
            ids[i], ids[gone] = merged[tree[1] >> 32], -1
            follower = after[i] = after[gone]
            changed = [(i, NO_PAIR)]
            if follower < n:
                before[follower] = i
                rank = ranks.get(ids[i] * width + ids[follower])
                changed = [(gone, NO_PAIR), (i, NO_PAIR if rank is None else rank << 32 | i)]
            left = before[i]
            if left >= 0:
                rank = ranks.get(ids[left] * width + ids[i])
                changed.append((left, NO_PAIR if rank is None else rank << 32 | left))
            for leaf, value in changed:
                node = size + leaf
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def pair_values(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaf values of pairs: rank and place, or NO_PAIR where the pair does not merge or an id is negative."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.vocabulary.width + right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at] << 32 | place, NO_PAIR)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of many pieces of at most SHORT bytes; one segment tree a row, all advanced together."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        size = 1 << int(max(2, lengths.max()) - 1).bit_length()
        inside = np.arange(size + 1) < lengths[:, None]
        ids = np.full((len(pieces), size + 1), -1, np.int64)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((len(pieces), 2 * size), NO_PAIR, np.int64)
        tree[:, size:] = self.pair_values(ids[:, :-1], ids[:, 1:], np.arange(size))
        for node in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        # Column 0 of before and the last column of after and ids stand for "none".
        after = np.minimum(np.arange(size + 1) + 1, size) * np.ones((len(pieces), 1), np.int64)
        before = (np.arange(size + 1) - 1) * np.ones((len(pieces), 1), np.int64)
        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            best = tree[row, 1]
            i = best & PLACE
            gone = after[row, i]
            follower = after[row, gone]
            ids[row, i], ids[row, gone] = self.merged[best >> 32], -1
            after[row, i], before[row, follower] = follower, i
            left = before[row, i]
            has_left = left >= 0
            changed = np.stack([gone, i, np.where(has_left, left, gone)])
            values = np.stack([
                np.full(len(row), NO_PAIR),
                self.pair_values(ids[row, i], np.where(follower < size, ids[row, follower], -1), i),
                np.where(has_left, self.pair_values(ids[row, left], ids[row, i], left), NO_PAIR),
            ])
            node = size + np.minimum(changed, size - 1)
            tree[row, node] = values
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] != NO_PAIR]
        kept = ids >= 0
        packed, ends = ids[kept].astype(np.int32).tobytes(), 4 * np.cumsum(kept.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Packed ids of distinct pieces, short ones together by length."""
        out, short = {}, {}
        for piece in pieces:
            data = piece.encode()
            if len(data) > SHORT:
                out[piece] = self.merge(data)
            else:
                short.setdefault(max(2, len(data) - 1).bit_length(), []).append((piece, data))
        for group in short.values():
            out.update(zip([p for p, _ in group], self.merge_short([d for _, d in group])))
        return out

    def stretches(self, text: str) -> Iterator[str]:
        """A text in stretches of about STRETCH characters, cut where a word begins."""
        start = 0
        while len(text) - start > STRETCH and (cut := WORD_STARTS.search(text, start + STRETCH)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def encode_stretches(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of stretches without special tokens; a space before a visible character always begins a piece."""
        split = [WORD_STARTS.split(t) if SPACE_RUN.search(t) else t.split(" ") for t in stretches]
        firsts = [words.pop(0) for words in split]
        known = self.known
        new = list({w for words in split for w in words if w not in known})
        # Unseen words are cut into pieces in one string: each starts a piece wherever it stands.
        cut = PIECES.findall(" " + " ".join(new)) if new else []
        cut_firsts = [PIECES.findall(f) for f in firsts]
        ids = self.encode_pieces(list({*cut, *chain.from_iterable(cut_firsts)}))
        ends = np.searchsorted(np.cumsum([len(p) for p in cut]), np.cumsum([1 + len(w) for w in new])) + 1
        packed = [b"".join(map(ids.__getitem__, cut[a:b])) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        ids_of_new = dict(zip(new, packed))
        out = [b"".join([*map(ids.__getitem__, first), *[known.get(w) or ids_of_new[w] for w in words]]) for first, words in zip(cut_firsts, split)]
        for word in new[: max(0, REMEMBERED_WORDS - len(known))]:
            known[word] = ids_of_new[word]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts; the strings of special tokens become their ids."""
        special = self.vocabulary.special
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, int, str]] = []

        def flush() -> None:
            for (row, place, _), ids in zip(waiting, self.encode_stretches([w[2] for w in waiting])):
                out[row][place] = ids
            waiting.clear()

        held = 0
        for row, text in enumerate(texts):
            for part in self.special.split(text) if self.special else [text]:
                if part in special:
                    out[row].append(np.int32(special[part]).tobytes())
                    continue
                for stretch in self.stretches(part) if part else ():
                    waiting.append((row, len(out[row]), stretch))
                    out[row].append(b"")
                    held += len(stretch)
                    if held > STRETCH:
                        flush()
                        held = 0
        flush()
        return [np.frombuffer(b"".join(parts), np.int32) for parts in out]


def list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else np.empty(0, np.int32)))


def with_column(df: DataFrame, source: str, out: str, kind: T.DataType, start: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """Add column ``out`` computed from ``source`` a few rows at a time; ``start`` makes each task's function."""
    kept = [c for c in df.columns if c != out]
    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField(out, kind)])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), function(part[source])], names=[*kept, out])

    return df.mapInArrow(mapped, schema)


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array of int): the tokens of column ``text``.

    NULL and the empty text give an empty array. A column already named
    ``ids`` is replaced; all others stay.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    def start() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary.value)
        return lambda texts: list_array(encoder.encode([t or "" for t in texts.to_pylist()]))

    return with_column(df, text, ids, T.ArrayType(T.IntegerType()), start)


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add column ``text``: the text that the tokens in column ``ids`` stand for, special tokens included.

    NULL and an empty array give an empty text; bytes that are no UTF-8
    become replacement characters. A column already named ``text`` is replaced.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    def start() -> Callable[[pa.Array], pa.Array]:
        bytes_of = vocabulary.value.bytes_of.__getitem__

        def decoded(rows: pa.Array) -> pa.Array:
            flat, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            return pa.array([b"".join(map(bytes_of, flat[a:b].tolist())).decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)], pa.string())

        return decoded

    return with_column(df, ids, text, T.StringType(), start)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``; return counts and digests of ids and decoded text.

    One row per document: doc_id, n_tokens, ids_sha256 (of the ids joined by
    commas), decoded_sha256. ``tokenizer`` is a tokenizer file; by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = decode(encode(documents, path).select("doc_id", "ids"), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
