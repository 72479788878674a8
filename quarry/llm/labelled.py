"""Training rows for the text classifiers: a bounded sample and a fixed hold-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are no training rows, which bounds what reaches the driver; the others are used as a whole.
TRAINING_CHARACTERS = 100_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that training never sees: crc32 of the id's text, modulo 5, is 0."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list[bytes], list[int]]:
    """Whole texts (UTF-8) and 0/1 labels of at most ``limit`` rows that are not held out; empty lists if there are none.

    Half of the sample is reserved for each label, so that a rare one is learned too;
    rows are taken in the order of a hash of their id, which is the same on every run.
    The sample is the only thing that reaches the driver; ``limit`` and TRAINING_CHARACTERS bound it.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most ``limit`` pairs of two numbers: bounded, so the documents need no shuffle.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").where(F.length("text") <= TRAINING_CHARACTERS).collect())
    rows.sort(key=lambda row: (row.doc_id, row.label, row.text))
    return [row.text.encode() for row in rows], [row.label for row in rows]
