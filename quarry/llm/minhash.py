"""Near duplicates by b-bit MinHash, with exact links.

1. Every document is reduced to its set of word shingles, the minima of many hash
   functions over that set, and a signature that packs the low bits of the minima.
   Documents with equal sets are one from here on.
2. Runs of minima (bands) put similar documents into common buckets.  Inside a bucket,
   signatures are compared by counting equal bit groups, corrected for chance hits.  What
   comes near the threshold is joined into families; a family misses a true link with a
   chance below one in a million.
3. Within each family, links are confirmed on the full shingle sets.  Their connected
   components are the result.

Buckets and families emit one link per member, never all pairs.  One that is too large for
a task is cut into blocks, and every pair of blocks is a task of its own.

Defined results: null texts and texts without words have an empty set and are linked with
nothing; equal texts are always linked; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import in_blocks
from quarry.llm.components import components, spread
from quarry.llm.runs import pieces, runs
from quarry.llm.sizes import measured
from quarry.llm.words import mixed, shingle_hashes, word_hashes
from quarry.session import ensure_checkpoint_dir
from quarry.tables import load

HASHES = 128
LOW_BITS = 2                  # kept of every minimum
MISSED = 1e-6                 # largest chance that no band brings a linked pair together
BUCKET_ROWS = 8_192           # rows of one bucket that a task compares at once
FAMILY_SHINGLES = 4_000_000   # shingles of one family that a task compares at once
_random = np.random.default_rng(6)
FACTORS = _random.integers(1, 1 << 63, (HASHES, 1), dtype=np.uint64) | np.uint64(1)
TERMS = _random.integers(0, 1 << 63, (HASHES, 1), dtype=np.uint64)
PAIR_MASK = np.uint64(0x5555555555555555)


def band_rows(similarity: float) -> int:
    """The longest band that still brings pairs of this similarity together almost surely."""
    return max((rows for rows in range(1, 17) if (1 - similarity ** rows) ** (HASHES // rows) <= MISSED), default=1)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text)[0], length))


def minima(shingles: np.ndarray, slab: int = 4096) -> np.ndarray:
    """The smallest value of each hash function over the set, 32 bits each."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), slab):
        lowest = np.minimum(lowest, (shingles[start:start + slab] * FACTORS + TERMS).min(axis=1))
    return lowest >> np.uint64(32)


def pack(lowest: np.ndarray) -> np.ndarray:
    """Low bits of the minima, side by side in 64-bit words."""
    per_word = 64 // LOW_BITS
    parts = (lowest & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, per_word) << np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(parts, axis=1)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures: equal groups of low bits, less those equal by chance."""
    differing = one ^ others
    groups = (differing | differing >> np.uint64(1)) & PAIR_MASK
    equal = 1 - np.bitwise_count(groups).sum(axis=-1, dtype=np.int64) / HASHES
    chance = 2.0 ** -LOW_BITS
    return (equal - chance) / (1 - chance)


def lowest_estimate(similarity: float) -> float:
    """An estimate that pairs of this similarity fall below about once in ten million."""
    equal = similarity + (1 - similarity) * 2.0 ** -LOW_BITS
    return similarity - 5.2 * (equal * (1 - equal) / HASHES) ** 0.5 / (1 - 2.0 ** -LOW_BITS)


def signatures(docs: DataFrame, words: int, similarity: float, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, set_high, set_low, bands, signature) per document; no shuffle."""
    rows = band_rows(similarity)
    bands = HASHES // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingle_set(text or b"", words)
                if not len(shingles):
                    found.append((0, None, None, None, None))
                    continue
                lowest = minima(shingles)
                keys = np.arange(bands, dtype=np.uint64)
                for row in lowest[:bands * rows].reshape(bands, rows).T:
                    keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15) ^ (keys >> np.uint64(29))
                high = int(np.bitwise_xor.reduce(shingles).view(np.int64))
                low = int(mixed(shingles, 0xBF58476D1CE4E5B9).sum().view(np.int64))
                found.append((len(shingles), high, low, keys.astype(np.int64).tolist(), pack(lowest).tobytes()))
            columns = list(zip(*found, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["id", "n_shingles", "set_high", "set_low", "bands", "signature"])

    return docs.select(id_column, text_column).mapInArrow(
        run, "id long, n_shingles long, set_high long, set_low long, bands array<long>, signature binary")


def _links_in_groups(rows: DataFrame, key: str, value: str, close: Callable) -> DataFrame:
    """Links (a, b) found by ``close`` among the rows of each (key, task).

    A task reads its rows in the order of their groups and holds one group at a time.
    ``close(values)`` returns the comparison that ``spread`` needs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, keys=2, least=2):
            ids = group.column(2).to_numpy()
            first = spread(len(ids), close(group.column(3).to_pylist()))
            moved = first != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], ["a", "b"])

    return (rows.select(key, "task", "id", value).repartition(key, "task").sortWithinPartitions(key, "task", "id")
            .mapInArrow(run, "a long, b long"))


def _near_signatures(least: float) -> Callable:
    def close(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        packed = np.frombuffer(b"".join(values), np.uint64).reshape(len(values), -1)
        return lambda item, others: estimated_similarity(packed[item], packed[others]) >= least
    return close


def _linked_sets(percent: int) -> Callable:
    def close(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(value) // 8 for value in values])
        known, flat = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(len(known), bool)

        def linked(item: int, others: np.ndarray) -> np.ndarray:
            own = flat[starts[item]:starts[item] + sizes[item]]
            smaller, larger = np.minimum(sizes[others], sizes[item]), np.maximum(sizes[others], sizes[item])
            possible = 100 * smaller >= percent * larger
            result = np.zeros(len(others), bool)
            if possible.any():
                chosen = others[possible]
                marked[own] = True
                lengths = sizes[chosen]
                begins = np.cumsum(lengths) - lengths
                at = np.arange(lengths.sum()) + np.repeat(starts[chosen] - begins, lengths)
                common = np.add.reduceat(marked[flat[at]].astype(np.int64), begins)
                marked[own] = False
                result[possible] = 100 * common >= percent * (lengths + sizes[item] - common)
            return result
        return linked
    return close


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Documents are linked when their sets of ``words``-word shingles have
    100 * intersection >= percent * union; a component is named by its smallest id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    similarity = percent / 100
    signed = signatures(docs, words, similarity, id_column, text_column).checkpoint()
    same = ["n_shingles", "set_high", "set_low"]
    classes = (signed.where(F.col("n_shingles") > 0).groupBy(*same)
               .agg(F.min(F.struct("id", "bands", "signature")).alias("first")).select(*same, "first.*").checkpoint())

    buckets = classes.select("id", "signature", F.explode("bands").alias("bucket"), F.lit(1).alias("one"))
    near = _links_in_groups(in_blocks(buckets, "bucket", "one", BUCKET_ROWS), "bucket", "signature",
                            _near_signatures(lowest_estimate(similarity)))
    families = measured(components(near))

    members = (docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")).join(families, "node")
               .select(F.col("node").alias("id"), F.col("component").alias("family"), "text"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [shingle_set(text or b"", words) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(f) for f in found], pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
                ["id", "family", "size", "shingles"])

    whole = members.mapInArrow(sets, "id long, family long, size long, shingles binary").checkpoint()
    confirmed = components(_links_in_groups(in_blocks(whole, "family", "size", FAMILY_SHINGLES), "family", "shingles", _linked_sets(percent)))

    named = classes.select(*same, F.col("id").alias("node")).join(measured(confirmed), "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    return signed.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_first(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, left of every group of near duplicates."""
    copies = near_duplicates(docs, words, percent).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(measured(copies), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str, words: int = 3, percent: int = 85) -> DataFrame:
    """Every document's set size and near-duplicate group, and whether it is the one to keep."""
    found = near_duplicates(load(spark, data_dir, "documents"), words, percent)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
