"""Exact removal of long repeated byte strings with a run-length index.

Every string of ``length`` bytes has an anchor: among the byte runs inside it, the one with
the smallest hash.  Equal strings have equal anchors, so only texts around the same anchor
need comparing.  The strings that share one anchor occurrence are neighbours and form a
segment.

1. Anchors that occur once in the corpus cannot be part of a repeated string and drop out.
2. Equal segments are counted before anything is indexed; what occurs twice is repeated.
3. The different segments around an anchor are indexed together: a run-compressed
   Burrows-Wheeler transform with the suffix positions and match lengths at both ends of
   its runs.  From these samples alone, the index streams the longest match elsewhere for
   every position of its text, and strings matching over the full length are marked.

Anchors that very many different segments share are cut into blocks, and every pair of
blocks is indexed, so no task holds more than a fixed amount of text.

Defined results: a null text counts as empty; texts shorter than ``length`` keep every byte;
equal strings count wherever they start, in the same document too and when they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import in_blocks
from quarry.llm.runs import pieces, runs
from quarry.llm.sizes import measured
from quarry.llm.words import BYTE_CODES, mixed
from quarry.session import ensure_checkpoint_dir
from quarry.tables import load

ANCHOR = 64                  # bytes of an anchor
INDEXED = 2_000_000          # bytes indexed at once
SEPARATOR = b"\xff"          # no byte of UTF-8
STEP = 0x9E3779B97F4A7C15    # odd, so it has an inverse modulo 2**64
INVERSE = pow(STEP, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, base, np.uint64))) if count else np.zeros(0, np.uint64)


class _Powers:
    """Powers of STEP and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, 2 * len(self.up), 1 << 16)
            self.up, self.down = _powers(STEP, size), _powers(INVERSE, size)
        return self.up[:count], self.down[:count]


POWERS = _Powers()


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text number, anchor hash, digest, start, size) of each segment: the strings in it share one anchor occurrence.

    The texts are looked at as one, which saves most of the time for short ones; strings
    across their borders are left out.  Both hashes come from the same running sums.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    count = len(data) - ANCHOR + 1
    up, down = POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up, out=sums[1:])
    rolled = sums[ANCHOR:] - sums[:-ANCHOR]
    rolled *= down[:count]
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD1342543DE82EF95)
    # The hash above, the place below: the smallest of both is the leftmost smallest hash.
    lowest = (rolled & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    covered, window = 1, length - ANCHOR + 1
    while covered < window:
        more = min(covered, window - covered)
        lowest = np.minimum(lowest[:-more], lowest[more:])
        covered += more
    # A segment ends where the anchor changes or the text has no room for another string.
    begins = np.cumsum(sizes) - sizes
    change = np.ones(len(lowest) + 1, bool)
    np.not_equal(lowest[1:], lowest[:-1], out=change[1:-1])
    change[begins[begins < len(lowest)]] = True
    over = begins + np.maximum(sizes - length + 1, 0)
    change[over[over < len(lowest)]] = True
    edges = np.flatnonzero(change)
    starts, stops = edges[:-1], edges[1:] - 1 + length
    owner = np.searchsorted(begins, starts, "right") - 1
    inside = starts < over[owner]
    starts, stops, owner = starts[inside], stops[inside], owner[inside]
    digests = mixed(mixed((sums[stops] - sums[starts]) * down[starts], 0x9E3779B97F4A7C15) + (stops - starts).astype(np.uint64), 0xD1342543DE82EF95)
    anchors = rolled[(lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return owner, anchors.astype(np.int64), digests.astype(np.int64), starts - begins[owner], stops - starts


class RunLengthIndex:
    """The runs of a text's Burrows-Wheeler transform, with samples at both ends of each run."""

    def __init__(self, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8)
        order = suffix_order(data)
        before = data[order - 1].astype(np.int16)              # the transform
        before[order == 0] = -1                                # nothing stands before the text: a run of its own
        change = np.flatnonzero(before[1:] != before[:-1]) + 1
        heads, tails = np.append(0, change), np.append(change - 1, len(data) - 1)
        self.size = len(data)
        self.symbols, self.lengths = before[heads], tails - heads + 1
        # At a run's head the match with the suffix above is sampled, at its tail that with the suffix below.
        matched = common_prefixes(data, order[heads[1:] - 1], order[heads[1:]])
        self.head_places, self.head_matches = order[heads], np.append(0, matched)
        self.tail_places, self.tail_matches = order[tails], np.append(matched, 0)

    def matching_statistics(self) -> np.ndarray:
        """For every position, the length of the longest match that starts anywhere else.

        Inside a run the neighbouring suffix moves along with the position, so its match is
        one byte shorter than at the position before: the samples give all other lengths.
        """
        longest = np.zeros(self.size, np.int64)
        for places, matches in ((self.head_places, self.head_matches), (self.tail_places, self.tail_matches)):
            reach = np.full(self.size, -1, np.int64)
            reach[places] = places
            source = np.maximum.accumulate(reach)
            ends = np.zeros(self.size, np.int64)
            ends[places] = places + matches
            np.maximum(longest, np.where(source >= 0, ends[source] - np.arange(self.size), 0), out=longest)
        return longest


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one big-endian number; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)]).view(">u8").ravel().astype(np.uint64)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the compared length; only suffixes still tied are sorted again."""
    size = len(data)
    order = np.argsort(_eight_bytes(data))
    keys = _eight_bytes(data)[order]
    first = np.append(True, keys[1:] != keys[:-1])
    group = np.flatnonzero(first)[np.cumsum(first) - 1]        # a group is named by its first rank
    rank = np.empty(size, np.int64)
    rank[order] = group
    depth = 8
    while True:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            return order
        suffixes = order[tied]
        further = suffixes + depth
        key = rank[suffixes] * (size + 1) + np.where(further < size, rank[np.minimum(further, size - 1)] + 1, 0)
        again = np.argsort(key)
        order[tied] = suffixes[again]
        key = key[again]
        new = np.append(True, key[1:] != key[:-1])
        first[tied] = new
        rank[order[tied]] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
        depth *= 2


def common_prefixes(data: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes."""
    words = _eight_bytes(data)
    matched = np.zeros(len(one), np.int64)
    going = np.arange(len(one))
    while len(going):
        a, b = one[going] + matched[going], other[going] + matched[going]
        inside = (a < len(data)) & (b < len(data))
        going, a, b = going[inside], a[inside], b[inside]
        equal = words[a] == words[b]
        rest, a, b = going[~equal], a[~equal], b[~equal]
        differing = words[a] ^ words[b]
        matched[rest] += (differing[:, None] < np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)).sum(axis=1)
        going = going[equal]
        matched[going] += 8
    return np.minimum(matched, len(data) - np.maximum(one, other))


def repeated_strings(texts: list[bytes], length: int) -> list[list[dict[str, int]]]:
    """For each text, the byte ranges covered by strings of ``length`` bytes that start anywhere else in ``texts``."""
    joined = SEPARATOR.join(texts) + SEPARATOR
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    repeated = RunLengthIndex(joined).matching_statistics() >= length
    found = []
    for begin, size in zip(begins.tolist(), sizes.tolist(), strict=True):
        starts = np.flatnonzero(repeated[begin:begin + max(0, size - length + 1)])
        breaks = np.flatnonzero(np.diff(starts) > 1)
        found.append([{"start": int(a), "stop": int(b) + length} for a, b in
                      zip(starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)], strict=True)] if len(starts) else [])
    return found


def repeated_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """(id, ranges): the byte ranges of each document that repeated strings cover.  ``docs`` has id and text."""
    ensure_checkpoint_dir(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 32):
            owner, anchors, digests, starts, sizes = segments([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array(digests), pa.array(batch.column(0).to_numpy()[owner]), pa.array(starts.astype(np.int32)),
                 pa.array(sizes.astype(np.int32))], ["anchor", "digest", "id", "start", "size"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("ranges", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])

        def indexed(held: list[pa.Table]) -> pa.RecordBatch:
            rows = pa.concat_tables(held)
            found = repeated_strings(rows.column(3).to_pylist(), length)
            return pa.RecordBatch.from_arrays([rows.column(0).combine_chunks(), rows.column(2).combine_chunks(), pa.array(found, schema.field(2).type)], schema=schema)

        held, size = [], 0
        for group in runs(batches, keys=2, least=2):           # whole groups, many to an index
            # Blocks of one anchor share segments, and a segment must not meet its own copy.
            if held and held[-1].column(0)[0] == group.column(0)[0]:
                yield indexed(held)
                held, size = [], 0
            held.append(group)
            size += group.column(3).nbytes
            if size >= INDEXED:
                yield indexed(held)
                held, size = [], 0
        if held:
            yield indexed(held)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for text, wanted in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["anchor"] for w in wanted], pa.int64()), pa.array([w["digest"] for w in wanted], pa.int64()),
                     pa.array([text[w["start"]:w["start"] + w["size"]] for w in wanted], pa.binary())], ["anchor", "digest", "segment"])

    # Used twice: cutting the texts again costs less than storing some 40 bytes for each segment.
    cuts = docs.select("id", "text").mapInArrow(cut, "anchor long, digest long, id long, start int, size int")
    several = cuts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).where(F.col("n") > 1)
    met = cuts.join(several.select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchor").checkpoint()

    kinds = met.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.first("mixed").alias("mixed"), F.min(F.struct("id", "start", "size")).alias("at"))
    wanted = (kinds.where("mixed").groupBy("at.id")
              .agg(F.collect_list(F.struct("anchor", "digest", F.col("at.start").alias("start"), F.col("at.size").alias("size"))).alias("wanted"))).checkpoint()
    sliced = (docs.select("id", "text").join(measured(wanted.select("id")), "id").join(wanted, "id").select("text", "wanted")
              .mapInArrow(texts, "anchor long, digest long, segment binary").withColumn("bytes", F.octet_length("segment")))
    tasks = in_blocks(sliced, "anchor", "bytes", INDEXED, "digest")
    matched = (tasks.select("anchor", "task", "digest", "segment").repartition("anchor", "task").sortWithinPartitions("anchor", "task", "digest")
               .mapInArrow(index, "anchor long, digest long, ranges array<struct<start:int,stop:int>>").where(F.size("ranges") > 0))
    twice = kinds.where(F.col("n") > 1).select("anchor", "digest", F.array(F.struct(F.lit(0).alias("start"), F.col("at.size").alias("stop"))).alias("ranges"))
    marked = matched.unionByName(twice)
    return (met.join(marked, ["anchor", "digest"])
            .select("id", F.transform("ranges", lambda r: F.struct((r.start + F.col("start")).alias("start"), (r.stop + F.col("start")).alias("stop"))).alias("ranges"))
            .groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges")))


def merged(ranges: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch made one."""
    found: list[list[int]] = []
    for part in ranges or []:
        if found and part["start"] <= found[-1][1]:
            found[-1][1] = max(found[-1][1], part["stop"])
        else:
            found.append([part["start"], part["stop"]])
    return [(a, b) for a, b in found]


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, kept, spans): the bytes left of each document and the ranges removed from it."""
    plain = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = repeated_ranges(plain, length).checkpoint()
    ids = measured(found.select("id"))
    # Texts without repeats stay where they are; the others meet their ranges.
    rows = (plain.join(ids, "id", "left_anti").withColumn("ranges", F.lit(None).cast(found.schema["ranges"].dataType))
            .unionByName(plain.join(ids, "id").join(found, "id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(id_column, pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
        for batch in pieces(batches):
            kept, spans = [], []
            for text, ranges in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                removed, parts, at = merged(ranges), [], 0
                for start, stop in removed:
                    parts.append((text or b"")[at:start])
                    at = stop
                kept.append(b"".join([*parts, (text or b"")[at:]]))
                spans.append([{"start": a, "stop": b} for a, b in removed])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, schema.field(2).type)], schema=schema)

    return rows.select("id", "text", "ranges").mapInArrow(run, f"{id_column} long, kept binary, spans array<struct<start:long,stop:long>>")


def repeated_string_digests(spark: SparkSession, data_dir: str, length: int = 200) -> DataFrame:
    """Per document: its size, how many bytes repeated strings cover, in how many runs, and the digest of the rest."""
    left = remove_repeated_strings(load(spark, data_dir, "documents"), length)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return left.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
