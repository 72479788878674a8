"""How filters interact: what each one removes in every order, and its fair share of the removals.

Every document is reduced to the set of filters it fails.  For each of the 2^n coalitions
of filters the documents that it removes are counted; these few numbers per part decide
everything else.  A filter removes at some step what the coalition up to it removes beyond
the coalition before it.  Its fair share, the Shapley value, is the solution of a least
squares problem over all coalitions: weights by coalition size, shares that add up to the
total.  The normal equations are solved in rational numbers, once, for a unit removal of each
coalition; the shares of a part are then whole-number sums over its coalitions.

Defined results: a null text counts as empty and a null language as an empty string; a
missing or null label counts as 0, and a document is labelled if any of its label rows is;
a null id comes before all others; an empty table gives no rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.tables import load

WORD_GAP = r"[\x20\x09-\x0D]+"


def solved(rows: list[list[Fraction]], size: int) -> list[list[Fraction]]:
    """Solve the linear equations whose first ``size`` columns are the unknowns, for all columns after them."""
    for at in range(size):
        pivot = next(i for i in range(at, size) if rows[i][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [value / rows[at][at] for value in rows[at]]
        for i in range(size):
            if i != at and rows[i][at]:
                rows[i] = [value - rows[i][at] * own for value, own in zip(rows[i], rows[at], strict=True)]
    return [row[size:] for row in rows]


def share_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the weight of every coalition's removals in n! times its Shapley value.

    Minimises the weighted squares of (removals - sum of the members' shares) over all
    coalitions but the empty and the full one, with the shares adding up to the full one's removals.
    """
    coalitions = range(2 ** n)
    weight = {c: Fraction(n - 1, comb(n, c.bit_count()) * c.bit_count() * (n - c.bit_count())) for c in coalitions[1:-1]}
    rows = []
    for i in range(n):
        own = {c: w for c, w in weight.items() if c >> i & 1}
        rows.append([*(sum((w for c, w in own.items() if c >> j & 1), Fraction()) for j in range(n)), Fraction(1),
                     *(own.get(c, Fraction()) for c in coalitions)])
    rows.append([*[Fraction(1)] * n, Fraction(), *(Fraction(int(c == 2 ** n - 1)) for c in coalitions)])
    shares = solved(rows, n + 1)[:n]      # the last unknown belongs to the side condition
    return [[int(factorial(n) * value) for value in row] for row in shares]


def audit(failures: DataFrame, filters: Sequence[str], part: str = "part", weight: str = "documents",
          losses: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of all ``filters``, and step in that order.

    ``failures`` has the part, one boolean per filter (true: the document fails it), the number
    of documents that the row stands for, and one boolean per entry of ``losses``.  At each step:
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing no other filter), ``<loss>_lost`` (removed
    here and marked so), and ``shapley``, the filter's removals summed over all orders.
    Filters are named by single characters.
    """
    n = len(filters)
    everything = 2 ** n - 1
    failed = sum((F.when(F.coalesce(name, F.lit(False)), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counted = {"all": F.lit(True), **{name: F.coalesce(name, F.lit(False)) for name in losses}}
    sums = failures.groupBy(part, failed.alias("_failed")).agg(
        *[F.sum(F.when(mark, F.col(weight)).otherwise(0)).alias(f"_{name}") for name, mark in counted.items()])
    # Removals of each coalition: documents that fail at least one of its filters.
    tables = sums.groupBy(part).agg(F.sum("_all").alias("_total"), *[
        F.array(*[F.sum(F.when(F.col("_failed").bitwiseAND(c) != 0, F.col(f"_{name}")).otherwise(0)) for c in range(2 ** n)]).alias(f"_{name}")
        for name in counted])
    removals = [F.col("_all")[c] for c in range(2 ** n)]
    shares = F.array(*[sum((value * w for value, w in zip(removals, row, strict=True) if w), F.lit(0)) for row in share_weights(n)])
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[j] for j in order), "step": step, "own": i,
                          "alone": 1 << i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, alone int, before int, after int>>")
    rows = tables.withColumn("_shares", shares).select("*", F.inline(listed))

    def at(name: str, coalition: Column | str) -> Column:
        return F.get(f"_{name}", coalition)

    def gained(name: str) -> Column:
        return at(name, "after") - at(name, "before")

    return rows.select(
        part, "filter_order", "step", (F.col("_total") - at("all", "after")).alias("kept"), gained("all").alias("removed"),
        (at("all", "alone") - gained("all")).alias("redundant"), (removals[everything] - at("all", everything - F.col("alone"))).alias("unique_fails"),
        *[gained(name).alias(f"{name}_lost") for name in losses],
        F.get("_shares", F.col("own")).cast("long").alias("shapley"))


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short, too repetitive, too many capitals, odd signs."""
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text), "D": text.rlike("[#$%&*|]")}


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Failed filters of all documents, in the form that :func:`audit` takes.

    Filter E fails each text that a document with a smaller id has as well.  Only ids, flags
    and digests of the texts are moved; equal rows are counted before they meet,
    so that a text with very many copies does not fill one task.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("_text"),
                       *[failed.alias(name) for name, failed in text_failures(text).items()])
    kinds = ["_text", "part", "A", "B", "C", "D", "good", "toxic"]
    same_id = rows.join(marks, "doc_id", "left").groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("_n"))
    # The smallest id of each kind, with the rows that have it, and all rows.
    firsts = same_id.groupBy(*kinds).agg(F.min(F.struct("doc_id", "_n")).alias("_first"), F.sum("_n").alias("_n"))
    own = F.struct("_first.doc_id")       # in a struct, a null compares as the smallest value
    originals = F.when(own.eqNullSafe(F.min(own).over(Window.partitionBy("_text"))), F.col("_first._n")).otherwise(0)
    split = F.array(F.struct(F.lit(False).alias("E"), originals.alias("documents")),
                    F.struct(F.lit(True).alias("E"), (F.col("_n") - originals).alias("documents")))
    return firsts.withColumn("_split", split).select(*kinds[1:], F.inline("_split"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of five text filters, by language."""
    failures = document_failures(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    return audit(failures, "ABCDE", losses=["good", "toxic"])
