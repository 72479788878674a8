"""Fuzzy passages that documents share, by collinear chaining of common word runs.

1. Seeds are hashes of short runs of words, thinned out so that every longer common run
   keeps at least one.  A stretch that repeats one word or short phrase over and over has one
   seed for each length it reaches.  Each seed is matched with the first document that has it and with
   the last one before its own, so the number of matches grows with the text and not with the square of
   a seed's frequency, and a passage is found whole where the first documents have only parts of it.
   Not found is a passage that only documents between those two have whole.
2. The matches of a document with one earlier document are chained: the best chain rises in
   both texts, and every step costs something for the words it skips.  A Fenwick tree over
   the earlier document's positions finds the best predecessor of each match.
3. Chains are aligned word by word: gaps are filled along the chain's diagonals and both
   ends extended as far as the texts agree.  What is long and alike enough is a passage.

A passage is reported for every document but the first that has it.

Defined results: null and empty texts have no passages; repetition inside one document is
not reported; other columns of the input are kept by ``remove_passages`` as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.runs import pieces, runs
from quarry.llm.sizes import measured
from quarry.llm.words import joined_hashes, mixed, shingle_hashes
from quarry.session import ensure_checkpoint_dir
from quarry.tables import load

SEED_WORDS = 6
SEED_WINDOW = 12         # one seed at least among so many neighbouring word runs
GAP_COST = 0.1           # per skipped word, in words of matched text
LEAST_WORDS = 40         # of a passage
LEAST_IDENTITY = 0.8     # share of a passage's words that are equal in both texts
MARGIN = LEAST_WORDS     # words that an alignment may reach beyond its chain
BLOCK = 128              # words of an earlier document that travel together
TOGETHER = 32            # texts hashed at once
MISMATCH = -2            # against +1 for an equal word, when ends are extended


def seeds(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, places, lengths) of the runs with the smallest hash among SEED_WINDOW neighbours.

    ``words`` are those of several texts, which begin at ``firsts``; no run crosses a border.

    Where the same run comes again and again, its first place stands for all.  If such a
    stretch has LEAST_WORDS words it gets further seeds, for that length, twice that length
    and so on, since the first document with the run may hold it once only.
    """
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(words) < SEED_WORDS + SEED_WINDOW:
        return nothing          # too short for a passage as well
    found = shingle_hashes(words, SEED_WORDS)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    crossing = owner[:len(found)] != owner[SEED_WORDS - 1:]
    found[crossing] = ~np.uint64(0)
    # The hash above, the place below: the smallest of both is the leftmost smallest hash.
    lowest = (found & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(found), dtype=np.uint64)
    covered = 1
    while covered < SEED_WINDOW:
        more = min(covered, SEED_WINDOW - covered)
        lowest = np.minimum(lowest[:-more], lowest[more:])
        covered += more
    place = (lowest[np.append(True, lowest[1:] != lowest[:-1])] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = place[~crossing[place]]
    if not len(place):
        return nothing
    again = np.append(False, (np.diff(place) < SEED_WINDOW) & (found[place[1:]] == found[place[:-1]]) & (owner[place[1:]] == owner[place[:-1]]))
    first = np.flatnonzero(~again)
    last = place[np.append(first[1:], len(place)) - 1]
    extent = last - place[first] + SEED_WORDS
    for i in np.flatnonzero((last > place[first]) & (extent + 3 * SEED_WINDOW >= LEAST_WORDS)).tolist():
        start, period = place[first[i]], place[first[i] + 1] - place[first[i]]
        stop = min(last[i] + SEED_WORDS + SEED_WINDOW + period, firsts[owner[start] + 1])
        ahead = words[start + period:stop]
        extent[i] = period + int(np.append(words[start:start + len(ahead)] == ahead, False).argmin())
    place = place[first]
    hashes, places, lengths = [found[place]], [place], [np.full(len(place), SEED_WORDS)]
    length = LEAST_WORDS
    while (long := extent >= length).any():
        hashes.append(mixed(found[place[long]] + np.uint64(length), 0xA0761D6478BD642F))
        places.append(place[long])
        lengths.append(np.full(int(long.sum()), length))
        length *= 2
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(lengths)


def chain(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Chains of matches between two texts; ``here`` is ascending.  Returns indices per chain.

    A chain's score is SEED_WORDS for each match, less GAP_COST for each word skipped in
    either text.  Since that cost is a difference of positions, the best predecessor is the
    largest (score + cost of its own position) among all matches before it in both texts:
    a prefix maximum, which the Fenwick tree keeps.
    """
    order = np.unique(there, return_inverse=True)[1] + 1
    tree = [(-1e18, -1)] * (int(order.max()) + 1)
    before, score = [-1] * len(here), [0.0] * len(here)
    waiting: list[int] = []                       # matches at one place here cannot follow each other
    places, targets, ranks = here.tolist(), there.tolist(), order.tolist()
    for i, place in enumerate(places):
        if waiting and places[waiting[0]] != place:
            for j in waiting:
                entry, at = (score[j] + GAP_COST * (places[j] + targets[j]), j), ranks[j]
                while at < len(tree):
                    if tree[at] < entry:
                        tree[at] = entry
                    at += at & -at
            waiting = []
        best, at = (-1e18, -1), ranks[i] - 1
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (place + targets[i])
        score[i], before[i] = SEED_WORDS + max(gain, 0.0), best[1] if gain > 0 else -1
        waiting.append(i)
    used, chains = [False] * len(here), []
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(i)
            i = before[i]
        if found:
            chains.append(np.array(found[::-1]))
    return chains


def align(here: np.ndarray, there: np.ndarray, anchors: list[tuple[int, int, int]], margin: int = MARGIN) -> tuple[int, int, int]:
    """(start, stop, equal words) of the passage in ``here``.

    ``anchors`` are (start, stop, shift): stretches of ``here`` that the chain matches with
    ``there`` at that shift.  Between two stretches the alignment changes its shift where
    that leaves most words equal.  ``margin`` bounds how far the end may move.
    """
    def equal(start: int, stop: int, shift: int) -> np.ndarray:
        result = np.zeros(max(0, stop - start), bool)
        low, high = max(start, -shift, 0), min(stop, len(there) - shift, len(here))
        if low < high:
            result[low - start:high - start] = here[low:high] == there[low + shift:high + shift]
        return result

    def reach(flags: np.ndarray) -> int:
        gains = np.append(0, np.cumsum(np.where(flags, 1, MISMATCH)))
        return int(gains.argmax())

    start, stop = anchors[0][0], anchors[-1][1]
    left = equal(max(0, start - MARGIN), start, anchors[0][2])[::-1]
    right = equal(stop, min(len(here), stop + margin), anchors[-1][2])
    more_left, more_right = reach(left), reach(right)
    same = int(left[:more_left].sum() + right[:more_right].sum())
    for number, (begin, end, shift) in enumerate(anchors):
        same += int(equal(begin, end, shift).sum())
        if number + 1 < len(anchors):
            following = anchors[number + 1]
            first, second = equal(end, following[0], shift), equal(end, following[0], following[2])
            same += int((np.append(0, np.cumsum(first)) + np.append(np.cumsum(second[::-1])[::-1], 0)).max())
    return start - more_left, stop + more_right, same


def _promising(here: np.ndarray, there: np.ndarray, start: int, stop: int, shift: int, margin: int) -> bool:
    """False if too few words around a single stretch are equal for any passage."""
    low, high = max(start - MARGIN, -shift, 0), min(stop + margin, len(there) - shift, len(here))
    return np.count_nonzero(here[low:high] == there[low + shift:high + shift]) >= LEAST_IDENTITY * LEAST_WORDS


def _stretches(here: np.ndarray, there: np.ndarray, lengths: np.ndarray) -> list[dict[str, int]]:
    """A chain's matches as stretches of equal shift that do not overlap."""
    found: list[dict[str, int]] = []
    for place, shift, stop in zip(here.tolist(), (there - here).tolist(), (here + lengths).tolist(), strict=True):
        if found and found[-1]["shift"] == shift:
            found[-1]["stop"] = max(stop, found[-1]["stop"])
        elif not found or stop > found[-1]["stop"]:
            found.append({"start": max(place, found[-1]["stop"]) if found else place, "stop": stop, "shift": shift})
    return found


def _chains(docs: DataFrame) -> DataFrame:
    """(id, earlier, start, stop, margin, anchors) for every chain that may become a passage."""
    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, TOGETHER):
            words, _, _, firsts = joined_hashes([text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()])
            hashes, places, lengths = seeds(words, firsts)
            owner = np.searchsorted(firsts, places, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.astype(np.int64)), pa.array(batch.column(0).to_numpy()[owner]),
                 pa.array((places - firsts[owner]).astype(np.int32)), pa.array(lengths.astype(np.int32))], ["seed", "id", "place", "length"])

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("earlier", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("margin", pa.int32()),
                            ("anchors", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("shift", pa.int32())])))])
        rows = []
        for group in runs(batches, keys=2):
            here, there, lengths = (group.column(i).to_numpy() for i in (2, 3, 4))
            longest = np.append((np.diff(here) != 0) | (np.diff(there) != 0), True)      # of the matches at one pair of places
            here, there, lengths = here[longest], there[longest], lengths[longest]
            for found in chain(here, there):
                anchors = _stretches(here[found], there[found], lengths[found])
                if anchors[-1]["stop"] - anchors[0]["start"] + 2 * MARGIN >= LEAST_WORDS:
                    rows.append({"id": group.column(0)[0].as_py(), "earlier": group.column(1)[0].as_py(),
                                 "start": anchors[0]["start"], "stop": anchors[-1]["stop"], "margin": max(MARGIN, int(lengths[found[-1]])),
                                 "anchors": anchors})
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    found = docs.mapInArrow(planted, "seed long, id long, place int, length int")
    before = Window.partitionBy("seed").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    first = F.min(F.struct("id", "place")).over(before)
    latest = F.max(F.struct("id", (-F.col("place")).alias("place"))).over(before)         # its first place there
    matches = (found.select("id", "place", "length", first.alias("first"), latest.alias("latest")).where(F.col("first").isNotNull())
               .withColumn("latest", F.struct(F.col("latest.id").alias("id"), (-F.col("latest.place")).alias("place")))
               .select("id", F.col("place").alias("here"), "length", F.explode(F.array_distinct(F.array("first", "latest"))).alias("earlier"))
               .select("id", F.col("earlier.id").alias("earlier"), "here", F.col("earlier.place").alias("there"), "length"))
    return (matches.repartition("id").sortWithinPartitions("id", "earlier", "here", "there", "length")
            .mapInArrow(chained, "id long, earlier long, start int, stop int, margin int, anchors array<struct<start:int,stop:int,shift:int>>"))


def _with_earlier_words(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """Chains with the earlier document's word hashes around them, one row per ``block`` of ``words``.

    Earlier documents travel in blocks of words, and only those that a chain touches, so a
    document that very many others repeat is never copied whole.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, TOGETHER):
            words, _, _, firsts = joined_hashes([text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()])
            words, names, numbers, blocks = words.astype(np.uint32), [], [], []
            for name, first, stop in zip(batch.column(0).to_pylist(), firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                cuts = range(first, stop, BLOCK)
                names += [name] * len(cuts)
                numbers += range(len(cuts))
                blocks += [words[i:min(i + BLOCK, stop)].tobytes() for i in cuts]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(numbers, pa.int32()), pa.array(blocks, pa.binary())],
                                             ["earlier", "block", "words"])

    first, last = F.col("anchors")[0], F.element_at("anchors", -1)
    low = F.greatest(F.lit(0), F.floor((first.start + first["shift"] - MARGIN) / BLOCK)).cast("int")
    high = F.floor((last.stop + last["shift"] + F.col("margin")) / BLOCK).cast("int")
    touched = chains.withColumn("block", F.explode(F.sequence(low, high)))
    needed = measured(touched.select("earlier").distinct())
    blocks = docs.select(F.col("id").alias("earlier"), "text").join(needed, "earlier").mapInArrow(cut, "earlier long, block int, words binary")
    return touched.join(blocks, ["earlier", "block"])


def find_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, passages) for each document that repeats passages of earlier ones.

    A passage has ``start`` and ``stop`` (bytes of the UTF-8 text), ``n_words``, ``identity``
    and ``first_doc_id``, the earlier document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    chains = _chains(plain).checkpoint()
    # All chains of one document: together about as long as its text.
    own = _with_earlier_words(chains, plain).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "earlier", "stop", "margin", "anchors", "block", "words"))).alias("chains"))
    texts = plain.join(measured(chains.select("id").distinct()), "id")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("n_words", pa.int32()), ("identity", pa.float64()), ("first_doc_id", pa.int64())]))

    def passages(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, found: list[dict]) -> Iterator[dict]:
        for _, rows in groupby(found, key=itemgetter("start", "earlier", "stop", "margin", "anchors")):
            rows = list(rows)
            row, blocks = rows[0], {r["block"]: r["words"] for r in rows}         # a repeated row brings each block twice
            offset = row["block"] * BLOCK
            there = np.frombuffer(b"".join(blocks.values()), np.uint32)
            anchors = [(a["start"], a["stop"], a["shift"] - offset) for a in row["anchors"]]
            if len(anchors) == 1 and not _promising(words, there, *anchors[0], row["margin"]):
                continue
            start, stop, same = align(words, there, anchors, row["margin"])
            if stop - start >= LEAST_WORDS and same >= LEAST_IDENTITY * (stop - start):
                yield {"start": int(starts[start]), "stop": int(ends[stop - 1]), "n_words": stop - start,
                       "identity": same / (stop - start), "first_doc_id": row["earlier"]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, TOGETHER):
            words, starts, ends, firsts = joined_hashes([text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()])
            words = words.astype(np.uint32)
            found = [_uncovered(list(passages(words[a:b], starts[a:b], ends[a:b], chains.as_py())))
                     for a, b, chains in zip(firsts[:-1].tolist(), firsts[1:].tolist(), batch.column(2), strict=True)]
            kept = pa.array([bool(one) for one in found])
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), pa.array(found, kind).filter(kept)], [id_column, "passages"])

    return texts.join(own, "id").select("id", "text", "chains").mapInArrow(
        run, f"{id_column} long, passages array<struct<start:long,stop:long,n_words:int,identity:double,first_doc_id:long>>")


def _uncovered(passages: list[dict]) -> list[dict]:
    """The passages in order, without those that lie inside one of an earlier document."""
    kept: list[dict] = []
    for one in sorted(passages, key=lambda p: (p["first_doc_id"], p["start"] - p["stop"])):
        if not any(other["start"] <= one["start"] and one["stop"] <= other["stop"] for other in kept):
            kept.append(one)
    return sorted(kept, key=lambda p: (p["start"], p["first_doc_id"]))


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, stop in sorted(spans):
        kept.append(text[at:start])
        at = max(at, stop)
    return b"".join([*kept, text[at:]])


def remove_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document has; n_chars, if there, follows the text.

    A document that consists of such passages keeps an empty text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([without_spans(text.encode(), [(p["start"], p["stop"]) for p in passages]).decode()
                          for text, passages in zip(texts, found, strict=True)])

    name = "passages"
    while name in docs.columns:
        name += "_"
    found = find_passages(docs).withColumnRenamed("passages", name).distinct().checkpoint()      # a repeated row brings its passages twice
    changed = docs.join(measured(found.select("doc_id")), "doc_id").join(found, "doc_id").withColumn("text", cut("text", F.col(name)))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.join(measured(found.select("doc_id")), "doc_id", "left_anti").select(*docs.columns).unionByName(changed.select(*docs.columns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that an earlier document has, exactly or with small changes."""
    found = find_passages(load(spark, data_dir, "documents"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select(
        "doc_id", F.col("passage.first_doc_id").alias("first_doc_id"), F.col("passage.start").alias("start"),
        F.col("passage.stop").alias("stop"), F.col("passage.n_words").alias("n_words"), F.col("passage.identity").alias("identity"))
