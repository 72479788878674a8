"""Strict parsing of text into dates, timestamps and numbers.

ANSI mode makes a bad cast raise, so every parser here guards the text with a
regular expression and uses the ``try_`` forms: text that does not fit gives
null and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of accepted text, anchored at both ends.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DATE_SHAPES = {
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str, fmt: str) -> Column:
    """Date from text of exactly the shape of ``fmt``; anything else, or an
    impossible calendar date, gives null."""
    c = _col(c)
    shape = _DATE_SHAPES.get(fmt)
    parsed = F.try_to_timestamp(c, F.lit(fmt)).cast("date")
    return F.when(c.rlike(shape), parsed) if shape else parsed


def strict_timestamp_ntz(text: Column, shape: str, iso: str = "$1-$2-$3 $4:$5:00") -> Column:
    """Zone-less timestamp from text matching ``shape``, whose groups fill the places in
    ``iso``; else null.  No session time zone takes part, so every clock time is kept."""
    return F.when(text.rlike(shape), F.regexp_replace(text, shape, iso).try_cast("timestamp_ntz"))


def decimal_number(c: Column | str, trim: bool = True) -> Column:
    """Double from decimal text such as ``-12.5``; ``N/A``, blanks and null give null."""
    c = _col(c)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def signed_int(c: Column, scale: float | None = None, as_type: str = "int") -> Column:
    """Integer from text with an optional sign, optionally divided by ``scale``."""
    value = F.when(c.rlike(SIGNED_INTEGER_TEXT), c.try_cast(as_type))
    if scale is not None:
        value = value.cast("double") / F.lit(float(scale))
    return value


def integer_id(text: Column | str, strip_chars: str = " \n") -> Column:
    """BIGINT from text holding a decimal integer after stripping ``strip_chars``
    at both ends; other text gives null."""
    cls = "".join("\\n" if ch == "\n" else ch for ch in strip_chars)
    stripped = F.regexp_replace(_col(text), f"^[{cls}]+|[{cls}]+$", "")
    return F.when(stripped.rlike(SIGNED_INTEGER_TEXT), stripped.try_cast("bigint"))


_DAY_US = 86_400_000_000
_UTC_ZONES = {"UTC", "ETC/UTC", "GMT", "ETC/GMT", "Z", "+00:00", "Z+00:00", "UTC+00:00", "ETC/UCT", "UCT"}


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession

    session = SparkSession.getActiveSession()
    zone = session.conf.get("spark.sql.session.timeZone") if session else "UTC"
    return zone.upper() in _UTC_ZONES


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    In a UTC session the wall clock is the instant, so ``unix_micros`` is exact.
    In any other session the value is built from the date and the time of day,
    which read a ``timestamp_ntz`` without a zone, so daylight-saving gaps never
    shift it."""
    ts = _col(ts)
    if _session_is_utc():
        return F.unix_micros(ts.cast("timestamp"))
    return (F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(_DAY_US)
            + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint"))


def from_epoch_micros(micros: Column) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01 00:00 (the inverse
    of :func:`epoch_micros`, with the same choice of path)."""
    if _session_is_utc():
        return F.timestamp_micros(micros).cast("timestamp_ntz")
    days = F.floor(micros / F.lit(_DAY_US))
    rest = micros - days * F.lit(_DAY_US)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    seconds = ((rest % F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                (rest / F.lit(3_600_000_000)).cast("int"),
                                ((rest / F.lit(60_000_000)).cast("bigint") % 60).cast("int"), seconds)


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``seconds`` holding ``ts``."""
    width = seconds * 1_000_000
    return from_epoch_micros(F.floor(epoch_micros(ts) / F.lit(width)) * F.lit(width))


def bucket_index(ts: Column | str, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000))
