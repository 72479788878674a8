"""Fill-in-middle training texts: a middle part moves behind its prefix and suffix.

A text is a row of units: a run of letters A-Z, or any other single character.  One
``fullmatch`` of the repeated unit keeps every repetition, so the ends of that one group
give the number of units and the place of each possible cut.  Where a text is cut, and
which form it takes, follows from its id alone: repeated runs give the same output.

Three control strings mark the parts.  A text that already holds one stays plain, so the
original can always be read back.

Defined results: a null text counts as empty and stays plain; a null id counts as empty
text; rows with equal ids are cut by the same draws; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.runs import pieces
from quarry.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")


def draws(name: str, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the row's name and the seed only."""
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def rearranged(text: str, name: str, seed: int, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, length of the prefix, length of the middle, output) of one text."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    units = len(ends) - 1
    one, other, whether, which = draws(name, seed)
    if not text or whether % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    start, stop = sorted((ends[one % (units + 1)], ends[other % (units + 1)]))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if which % 100 < suffix_first:
        return units, "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def rearrange(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    ``rate`` per cent of the texts are rearranged, and ``suffix_first`` per cent of those
    put the suffix before the prefix (form ``spm``, else ``psm``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 128):
            done = [rearranged(text or "", name or "", seed, rate, suffix_first)
                    for name, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*done, strict=True), types)], names)

    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(id_column).cast("string").alias("name"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
            .withColumnRenamed("id", id_column))


def restored(form: Column, output: Column) -> Column:
    """The original text, read back from a rearranged one."""
    first, second, middle = (F.split(output, "<[PSM]>")[at] for at in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text read back from it."""
    return rearrange(load(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
