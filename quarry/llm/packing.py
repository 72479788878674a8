"""Packing documents into training sequences of one length, without padding.

A document is its token ids plus an end id.  Whole windows of it are sequences of their own;
what is left, its tail, has to share one.  Pairs and triples of tail lengths that fill a
window exactly are enumerated, and non-negative least squares finds how often to repeat each
so that together they use up the histogram of tail lengths.  The counts are rounded to whole
ones.  Tails that no combination takes are packed greedily, one behind the other, and cut
where a sequence ends.  The last sequences have lengths that are powers of two, which
need no padding either.

Texts are tokenised once, into a table in the shared folder, where each document also notes
how many tails of its length came before it in its part.  Only counts per part and
length are shuffled.  They give every tail its number among all tails of that length, and the
number gives its place: the plan has one entry per combination used, however many documents there are.

Defined results: a null text counts as empty and gives the end id alone; control strings of
the vocabulary become their ids; rows with equal ids are documents of their own; other
columns of the input are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from quarry.llm.bpe import SPLIT
from quarry.llm.runs import pieces
from quarry.llm.sizes import measured
from quarry.session import work_dir
from quarry.tables import load

VOCABULARY = "byte_bpe_50k.json"
PARTS_AT_ONCE = 4000        # parts whose offsets, some kilobytes each, may be broadcast


class Encoder:
    """Token ids of a text by a byte-level vocabulary file, computed by the faster of two equal libraries."""

    def __init__(self, path: str) -> None:
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        self.control = {token["content"]: token["id"] for token in saved["added_tokens"]}
        # The file writes each byte as a printable character; those that are none are numbered from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in saved["model"]["vocab"].items() if token not in self.control}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.control)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:      # a run of blanks too long for the split pattern
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder for a vocabulary file; each Python worker reads the file once."""
    return Encoder(path)


# ---------------------------------------------------------------- which lengths go together

def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of ``lengths`` that add up to ``window``, largest first; a pair ends in 0."""
    known = np.zeros(window + 1, bool)
    known[lengths] = True
    first, second = np.meshgrid(lengths, lengths, indexing="ij")
    rest = window - first - second
    fits = (first >= second) & (rest >= 0) & (second >= rest)
    found = np.column_stack([first[fits], second[fits], rest[fits]])
    return found[(found[:, 2] == 0) | known[found[:, 2]]]


def repeat_counts(histogram: np.ndarray, sets: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to repeat each of ``sets`` to come closest to ``histogram``.

    Coordinate descent.  Each round sets those combinations to their best value that promise
    the largest gain for all lengths they use, so that no two of them share a length.
    """
    left = histogram.astype(float)
    left[0] = 0
    counts = np.zeros(len(sets))
    used = sets > 0
    # Squared size of a combination's column: a length that it has twice counts four times.
    alike = (sets[:, 0] == sets[:, 1]).astype(int) + ((sets[:, 1] == sets[:, 2]) & used[:, 2]) + ((sets[:, 0] == sets[:, 2]) & used[:, 2])
    size = used.sum(axis=1) + 2 * alike
    for _ in range(rounds):
        pull = (left[sets] * used).sum(axis=1)
        step = np.maximum(pull / size, -counts)
        gain = step * (2 * pull - step * size)
        order = np.argsort(-gain, kind="stable")
        order = order[gain[order] > 0.01]
        if not len(order):
            break
        best = np.full(len(left), len(order))
        for slot in range(3):
            np.minimum.at(best, sets[order, slot], np.arange(len(order)))
        place = np.arange(len(order))
        chosen = order[np.all((best[sets[order]] == place[:, None]) | ~used[order], axis=1)]
        counts[chosen] += step[chosen]
        for slot in range(3):
            np.subtract.at(left, sets[chosen, slot], step[chosen])
        left[0] = 0
    return counts


class Plan:
    """Where the n-th tail of each length goes.

    ``starts`` holds length and first number of each stretch of tails that go to neighbouring
    sequences; ``sequence`` and ``offset`` say where its first one goes.  Later tails of a
    length go to the common line, which begins at ``line[length]`` for the first of them.
    """

    def __init__(self, histogram: np.ndarray) -> None:
        """``histogram``: number of tails by length; at 0, the number of whole windows."""
        self.window = window = len(histogram)
        sets = combinations(np.flatnonzero(histogram[1:]) + 1, window)
        wanted = np.rint(repeat_counts(histogram, sets)).astype(np.int64)
        members = [[length for length in row if length] for row in sets.tolist()]
        left = histogram.tolist()
        sequence = left[0]
        stretches = []
        planned = np.argsort(-wanted, kind="stable")[:np.count_nonzero(wanted)].tolist()
        # First the counts of the solution, then whatever still fits together.
        for i, most in [*((i, int(wanted[i])) for i in planned), *((i, int(histogram.sum())) for i in range(len(sets)))]:
            repeats = min(most, *(left[length] // members[i].count(length) for length in members[i]))
            if repeats:
                offset = 0
                for length in members[i]:
                    stretches.append((length, int(histogram[length]) - left[length], sequence, offset))
                    left[length] -= repeats
                    offset += length
                sequence += repeats
        taken = histogram - left
        stretches.sort()
        self.starts = np.array([length << 40 | number for length, number, _, _ in stretches], np.int64)
        self.sequence = np.array([s for _, _, s, _ in stretches], np.int64)
        self.offset = np.array([o for _, _, _, o in stretches], np.int64)
        self.taken = taken
        rest = (histogram - taken) * np.arange(window)
        self.line = np.cumsum(rest) - rest
        self.line_sequence, total = sequence, int(rest.sum())
        # Where the last sequences begin: full ones, then one for each binary digit of what remains.
        self.full = total - total % window
        sizes = [1 << bit for bit in reversed(range(window.bit_length())) if total % window >> bit & 1]
        self.last = np.cumsum([self.full, *sizes])

    def places(self, length: int, number: int) -> list[tuple[int, int, int]]:
        """(size, sequence, offset) of the pieces of the tail with this number among those of its length."""
        if number < self.taken[length]:
            at = int(np.searchsorted(self.starts, length << 40 | number, "right")) - 1
            return [(length, int(self.sequence[at]) + number - (int(self.starts[at]) & (1 << 40) - 1), int(self.offset[at]))]
        at = int(self.line[length]) + (number - int(self.taken[length])) * length
        found = []
        while length:
            if at < self.full:
                index, offset = divmod(at, self.window)
                room = self.window - offset
            else:
                end = int(np.searchsorted(self.last, at, "right"))
                index, offset, room = self.full // self.window + end - 1, at - int(self.last[end - 1]), int(self.last[end]) - at
            size = min(length, room)
            found.append((size, self.line_sequence + index, offset))
            at, length = at + size, length - size
        return found


# ---------------------------------------------------------------- jobs

def tokenised(docs: DataFrame, path: str, window: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Ids of each document, its tail length, and how many windows and tails of that length its part has before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(window, np.int64)
        for batch in pieces(batches, 256):
            rows = []
            for text in batch.column(1):
                ids = np.append(encoder(path).ids(text.as_py() or ""), end_id).astype("<u4")
                windows, tail = divmod(len(ids), window)
                rows.append((ids.tobytes(), part, tail, int(seen[0]), int(seen[tail]) if tail else 0))
                seen[0] += windows
                seen[tail] += tail > 0
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True), types)], names)

    names = ["id", "ids", "part", "tail", "windows_before", "tails_before"]
    types = [pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, ids binary, part int, tail int, windows_before long, tails_before long")


def pack(docs: DataFrame, vocabulary: str | None = None, window: int = 1024, end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents: id, ``start`` and ``length`` in the document, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, and their ``sequence_id`` and ``offset`` there.

    ``window`` is a power of two.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packing")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenised(docs, path, window, end_id, id_column, text_column).write.parquet(folder)
    tokens = spark.read.parquet(folder)

    whole = F.floor(F.octet_length("ids") / (4 * window)).cast("long")
    counts = (tokens.select("part", F.inline(F.array(F.struct(F.lit(0).alias("size"), whole.alias("n")),
                                                     F.struct(F.col("tail").alias("size"), (F.col("tail") > 0).cast("long").alias("n")))))
              .groupBy("part", "size").agg(F.sum("n").alias("n")))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)   # one row per part
    offsets = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("size", "before"))).alias("before")))
    histogram = np.zeros(window, np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():      # one row per length below the window
        histogram[row.size] = row.n
    plan = Plan(histogram)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            rows, of = [], []
            columns = [batch.column(i).to_pylist() for i in range(1, 5)]
            for at, (ids, tail, first, number) in enumerate(zip(*columns, strict=True)):
                total = len(ids) // 4
                found = [(window, first + i, 0) for i in range(total // window)] + (plan.places(tail, number) if tail else [])
                start = 0
                for length, sequence, offset in found:
                    rows.append((start, length, ids[4 * start:4 * (start + length)], total, sequence, offset))
                    start += length
                of += [at] * len(found)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *map(pa.array, zip(*rows, strict=True), types)], names)

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    kind = docs.schema[id_column].dataType.simpleString()
    return (tokens.join(measured(offsets, PARTS_AT_ONCE), "part")
            .select("id", "ids", "tail", (F.col("before")[F.lit(0)] + F.col("windows_before")).alias("first"),
                    (F.col("before")[F.col("tail")] + F.col("tails_before")).alias("number"))
            .mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))


def packed_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    return pack(load(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
