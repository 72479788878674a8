"""Byte-level BPE encoding and decoding by replaying merges over a corpus of words.

Each task takes its documents batch by batch.  The distinct words of a batch that are
not yet known form a small corpus, laid out as one row of tokens.  An inverted index
leads from the rank of a mergeable token pair to all positions where the pair stands;
the lowest rank is applied everywhere at once, and only the pairs touching a merged
token are looked up anew.  Documents are then put together from the encoded words.

Nothing is shuffled, and memory is bounded by one batch plus a word table of fixed size.

Defined results: a null text counts as empty and gives no tokens; special tokens are
ordinary text; other columns of the input are kept as they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.llm.runs import pieces
from quarry.tables import load

VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern published with the vocabulary: contractions, words, numbers, signs, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 250_000    # encoded words a task remembers between batches


class MergeReplay:
    """Encodes words by the ranks of a vocabulary: token bytes -> rank, which is also the token's id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        self.pattern = regex.compile(SPLIT)
        self.bytes_of_ids: dict[str, bytes] = {}             # word -> ids, little-endian unsigned 32-bit
        # Every way to put a token together from two others, sorted for look-up by pair.
        joins = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs = np.array([pair for pair, _ in joins], np.int64)
        self.merged = np.array([rank for _, rank in joins], np.int32)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; -1 where there is none."""
        pair = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.merged[place], -1)

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Replay the merges over all ``words`` at once."""
        data = [word.encode() for word in words]
        sizes = np.array([len(word) for word in data], np.int64)
        # One row of tokens; a -1 after each word (and one before the first) keeps pairs inside words.
        ends = np.cumsum(sizes + 1)
        tokens = np.full(1 + int(ends[-1]) if len(ends) else 1, -1, np.int32)
        inside = np.ones(len(tokens), bool)
        inside[0] = False
        inside[ends] = False
        tokens[inside] = self.single[np.frombuffer(b"".join(data), np.uint8)]
        following = np.arange(1, len(tokens) + 1, dtype=np.int32)
        before = np.arange(-1, len(tokens) - 1, dtype=np.int32)

        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            """Index the mergeable pairs that start at ``places``."""
            left, right = tokens[places], tokens[following[places]]
            whole = (left >= 0) & (right >= 0)
            places = places[whole]
            ranks = self.merge_ranks(left[whole], right[whole])
            possible = ranks >= 0
            ranks, places = ranks[possible], places[possible]
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            stops = [*starts[1:].tolist(), len(ranks)]
            for rank, start, stop in zip(ranks[starts].tolist(), starts.tolist(), stops):
                if rank not in index:
                    heappush(queue, rank)
                index[rank].append(places[start:stop])

        note(np.arange(len(tokens) - 1, dtype=np.int32))
        while queue:
            rank = heappop(queue)
            places = np.sort(np.concatenate(index.pop(rank)))
            places = places[np.diff(places, prepend=-1) > 0]  # a pair may have been noted twice
            after = following[places]
            left, right = tokens[places], tokens[after]
            still = (left >= 0) & (right >= 0)               # a neighbour may have changed since
            still[still] = self.merge_ranks(left[still], right[still]) == rank
            places, after = places[still], after[still]
            while len(places):
                # Of pairs that share a token, the leftmost goes first; the others are looked at again.
                free = np.append(True, places[1:] != after[:-1])
                here, gone = places[free], after[free]
                beyond = following[gone]
                tokens[here], tokens[gone] = rank, -2
                following[here], before[beyond] = beyond, here
                touched = np.concatenate([before[here], here])
                note(touched)
                places, after = places[~free], after[~free]
                left_over = tokens[places] >= 0
                places, after = places[left_over], after[left_over]
        kept = tokens >= -1
        ids = tokens[kept][1:]
        stops = np.flatnonzero(ids == -1)
        packed = ids.astype("<u4").tobytes()
        return {word: packed[4 * start:4 * stop] for word, start, stop
                in zip(words, [0, *(stops[:-1] + 1).tolist()], stops.tolist(), strict=True)} if words else {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.pattern.findall(text) for text in texts]
        known = self.bytes_of_ids
        if len(known) > KNOWN_WORDS:
            known.clear()
        fresh = list({word for words in split for word in words if word not in known})
        known.update(self.encode_words(fresh))
        return [b"".join([known[word] for word in words]) for words in split]

    def decode(self, ids: bytes) -> bytes:
        names = self.tokens
        return b"".join([names[token] for token in memoryview(ids).cast("I")])


@lru_cache(maxsize=2)
def merge_replay(vocabulary: str) -> MergeReplay:
    """The encoder for a vocabulary file; each Python worker reads the file once."""
    with open(vocabulary, "rb") as lines:
        return MergeReplay({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _text_groups(texts: list[str], limit: int = 4_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of neighbouring texts of about ``limit`` characters, with the place of their first."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        if at > first and size + len(text) > limit:
            yield first, texts[first:at]
            first, size = at, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def encode(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as an array in ``ids_column``."""
    path = vocabulary or default_vocabulary()
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            for first, texts in _text_groups([t or "" for t in batch.column(place).to_pylist()]):
                ids = merge_replay(path).encode(texts)
                offsets = pa.array([0, *_running(len(i) // 4 for i in ids)], pa.int32())
                values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
                kept = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(offsets, values)], names)

    if ids_column in docs.columns:
        raise ValueError(f"the input already has a column {ids_column}")
    names = [*docs.columns, ids_column]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType()))]))


def _running(sizes: Iterator[int]) -> Iterator[int]:
    total = 0
    for size in sizes:
        total += size
        yield total


def round_trip(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode its ids again, and return the digests of both per row."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            for first, texts in _text_groups([t or "" for t in batch.column(1).to_pylist()]):
                replay = merge_replay(path)
                ids = replay.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                     pa.array([hashlib.sha256(replay.decode(i)).hexdigest() for i in ids])],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(id_column, text_column)
            .mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_column))


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return round_trip(load(spark, data_dir, "documents"), vocabulary)
