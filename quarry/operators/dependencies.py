"""Finding a table's keys and dependencies from its data, and splitting it along them.

A set of columns determines another column if it takes as many distinct values alone as
together with that column.  Sets are tried from small to large.  A set is passed over when one
of its columns already follows from the others: it cannot be minimal.  One job per size counts
the distinct values of all sets that are left, with grouping sets.

A bounded number of rows is looked at first.  What fails there fails in the whole table, so only
the remaining candidates are counted on all rows; the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

FIRST_LOOK = 20_000     # rows that refute most candidates

Columns = frozenset[str]


def distinct_counts(rows: DataFrame, sets: Iterable[Columns]) -> dict[Columns, int]:
    """How many different values each set of columns has; nulls are equal to each other."""
    sets = list(set(sets))
    names = rows.columns
    if not sets:
        return {}
    # In a grouping id the last column has the lowest bit, set when the column is left out.
    ids = {sum(1 << place for place, name in enumerate(reversed(names)) if name not in wanted): wanted for wanted in sets}
    groups = rows.groupingSets([[F.col(name) for name in names if name in wanted] for wanted in sets], *names).agg(F.grouping_id().alias("_id"))
    found = {row["_id"]: row["count"] for row in groups.groupBy("_id").count().collect()}     # one row per set
    return {wanted: found.get(number, 0) for number, wanted in ids.items()}


def minimal_dependencies(table: DataFrame) -> tuple[dict[Columns, set[str]], set[Columns]]:
    """(columns that each set minimally determines, minimal keys) of ``table``; equal rows count as one."""
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.distinct().checkpoint()
    few = rows.limit(FIRST_LOOK).checkpoint()
    names = table.columns
    everything = frozenset(names)
    determined: dict[Columns, set[str]] = {}
    keys: set[Columns] = set()

    def follows(name: str, given: Columns) -> bool:
        return any(name in found and known <= given for known, found in determined.items())

    for size in range(len(names) + 1):
        sets = [s for s in map(frozenset, combinations(names, size)) if not any(follows(name, s - {name}) for name in s)]
        # What each set may determine: one more column, or all of them.
        claims = [(s, {name}) for s in sets for name in names if name not in s and not follows(name, s)]
        claims += [(s, everything) for s in sets]
        for looked_at in (few, rows):
            counts = distinct_counts(looked_at, {s for given, more in claims for s in (given, given | more)})
            claims = [(given, more) for given, more in claims if counts[given] == counts[given | more]]
        for given, more in claims:
            if more == everything:
                keys.add(given)
            else:
                determined.setdefault(given, set()).update(more)
    return determined, keys


def splits(names: Sequence[str], determined: dict[Columns, set[str]]) -> list[tuple[list[str], list[str]]]:
    """(determining, determined) columns of the tables to split off, in order, until only keys determine anything.

    Each step takes the smallest set that determines some but not all other columns; of
    several, the one that determines most.
    """
    left, found = frozenset(names), []
    while True:
        options = []
        for given in determined:
            follows = set(given)
            while more := {n for known, new in determined.items() if known <= follows for n in new} - follows:
                follows |= more
            moved = (follows & left) - given
            if given <= left and moved and follows & left != left:
                options.append((len(given), -len(moved), sorted(given), sorted(moved)))
        if not options:
            return found
        _, _, given, moved = min(options)
        found.append((given, moved))
        left -= set(moved)


def split(table: DataFrame, along: Sequence[tuple[list[str], list[str]]]) -> list[DataFrame]:
    """The tables split off, in order, and last the rest; each row once."""
    moved = [name for _, names in along for name in names]
    parts, left = [], table.columns
    for given, names in along:
        parts.append(table.select(*given, *names).distinct())
    return [*parts, table.select(*[name for name in left if name not in moved]).distinct()]


def rejoined(parts: Sequence[DataFrame], along: Sequence[tuple[list[str], list[str]]]) -> DataFrame:
    """The table that :func:`split` took apart."""
    whole = parts[-1]
    for part, (given, names) in reversed(list(zip(parts, along, strict=False))):
        side = part.select(*[F.col(name).alias(f"_{name}") for name in given], *names)
        same = reduce(lambda all_same, name: all_same & F.col(name).eqNullSafe(F.col(f"_{name}")), given, F.lit(True))
        whole = whole.join(side, same).drop(*[f"_{name}" for name in given])
    return whole
