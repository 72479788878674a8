"""SimHash fingerprints and the search for near ones.

Every pair of neighbouring words is hashed; each bit of the hash votes for or against
the same bit of the fingerprint, with the words' length as its weight, since long words
are the rarer ones.  Texts that share most of their wording get fingerprints that differ
in few bits, and the number of differing bits estimates the cosine of their term weights.

Defined results: a null text counts as empty; a text without words has the fingerprint
zero; equal texts have equal fingerprints; ASCII case is ignored; other columns of the
input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.runs import pieces
from quarry.llm.words import START, mixed, word_hashes

BITS = 128


def _terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes of all pairs of neighbouring words, as two columns, and their weights.

    The first word is paired with the start of the text, so one word makes one term.
    """
    words, starts, ends = word_hashes(text)
    length = (ends - starts).astype(np.float32)
    pairs = np.append(START, words)[:-1] * np.uint64(0xD1342543DE82EF95) + words
    weight = np.sqrt(length + np.append(np.float32(0), length)[:-1])
    return np.column_stack([mixed(pairs, 0xBF58476D1CE4E5B9), mixed(pairs, 0x94D049BB133111EB)]), weight


def fingerprint(text: bytes, slab: int = 16_384) -> bytes:
    """The text's fingerprint, BITS / 8 bytes."""
    hashes, weights = _terms(text)
    votes = np.zeros(BITS, np.float64)
    for start in range(0, len(hashes), slab):
        part, weight = hashes[start:start + slab], weights[start:start + slab]
        bits = np.unpackbits(part.view(np.uint8)).reshape(len(part), BITS)
        votes += 2.0 * (weight @ bits.astype(np.float32)) - weight.sum()
    return np.packbits(votes > 0).tobytes()


def fingerprints(docs: DataFrame, text_columns: Sequence[str] = ("text",), suffix: str = "_fingerprint") -> DataFrame:
    """``docs`` with each of ``text_columns`` replaced by its fingerprint in hexadecimal,
    named ``<column><suffix>``.  No shuffle; memory is bounded by one batch."""
    kept = [name for name in docs.columns if name not in text_columns]
    names = [*kept, *(f"{name}{suffix}" for name in text_columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            made = [pa.array([fingerprint(t or b"").hex() for t in column.cast(pa.binary()).to_pylist()])
                    for column in batch.columns[len(kept):]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], names)

    schema = ", ".join([f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept]
                       + [f"`{name}` string" for name in names[len(kept):]])
    return docs.select(*kept, *text_columns).mapInArrow(run, schema)


def _halves(hexadecimal: Column) -> tuple[Column, Column]:
    """A fingerprint as two integers."""
    return tuple(F.conv(F.substring(hexadecimal, start, 16), 16, -10).cast("long") for start in (1, 17))


def distance(one: Column, other: Column) -> Column:
    """Number of bits in which two hexadecimal fingerprints differ."""
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_halves(one), _halves(other), strict=True)), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of the two texts' weighted terms, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(one, other) * (np.pi / BITS)))


def near(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs (query, found, distance) of distinct fingerprints at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``.  The bits are cut into ``blocks`` blocks.
    ``radius`` differing bits touch at most that many blocks, so near fingerprints agree in
    the others: one table is made for every choice of blocks that may stay equal, keyed by
    them, and pairs that meet in a table are confirmed by their bits.  Rows with equal
    fingerprints are looked up once; join the result back on the fingerprint.
    """
    if not radius < blocks <= BITS // 4:
        raise ValueError("blocks must be more than radius, and at most one for each hexadecimal digit")
    width = BITS // 4 / blocks
    cuts = [round(i * width) for i in range(blocks + 1)]
    tables = list(combinations(range(blocks), blocks - radius))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.concat_ws("-", F.lit(str(number)), *[F.substring("fingerprint", cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in table])
                         for number, table in enumerate(tables)])
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("key"))

    return (keyed(queries, "query").join(keyed(prints, "found"), "key")
            .withColumn("distance", distance(F.col("query"), F.col("found"))).where(F.col("distance") <= radius)
            .select("query", "found", "distance").distinct())
