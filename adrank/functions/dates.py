"""Day parsing and day arithmetic as Spark column expressions.

The logs carry their day as raw text in several shapes. A text names a day when
it is ``yyyy-MM-dd`` (optionally followed by `` HH:mm:ss``, which is dropped) or
day-first ``d/M/yyyy`` with one- or two-digit day and month. Anything else --
null, empty, ``NaT``, or an impossible day such as ``2025-09-31`` -- has no day
and yields NULL. Parsing is strict and never raises, so one bad row cannot fail
a job.

Times are handled in UTC independently of the session time zone: day
boundaries are computed as epoch microseconds from ``unix_date``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of the raw day text that can name a day.
# (``\z`` anchors the end of the text; ``$`` would also accept a final newline.)
PLAIN_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_day(raw: Column | str) -> Column:
    """The day named by a raw log date text, or NULL when it names none.

    Each shape is recognised by a regular expression that fixes its digits,
    then read with Spark's own date cast, which rejects impossible days
    (``2025-09-31``) and is far cheaper than a pattern formatter. Day-first
    text is rearranged into ``yyyy-MM-dd`` before the cast.
    """
    raw = _col(raw)
    parts = F.split(raw, "/")
    day_first_as_iso = F.concat_ws("-", parts[2], F.lpad(parts[1], 2, "0"), F.lpad(parts[0], 2, "0"))
    return (
        F.when(raw.rlike(PLAIN_ISO_PATTERN), raw.try_cast("date"))
        .when(raw.rlike(ISO_DAY_PATTERN), F.substring(raw, 1, 10).try_cast("date"))
        .when(raw.rlike(DAY_FIRST_PATTERN), day_first_as_iso.try_cast("date"))
    )


def iso_day(raw: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text (as in exported result tables) read as a date."""
    raw = _col(raw)
    return F.when(raw.rlike(PLAIN_ISO_PATTERN), raw.try_cast("date"))


def day_text(day: Column | str) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text (map keys, JSON documents)."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def day_start_micros(day: Column | str) -> Column:
    """00:00 UTC of a day, as epoch microseconds."""
    return F.unix_date(_col(day)).cast("bigint") * F.lit(_MICROS_PER_DAY)


def run_time_micros(day: Column | str, hours: int) -> Column:
    """Scheduled run time of a data day: 00:00 UTC of the next day plus ``hours``."""
    return day_start_micros(day) + F.lit(_MICROS_PER_DAY + hours * _MICROS_PER_HOUR)


def logged_micros(ts: Column | str) -> Column:
    """A timestamp as epoch microseconds (time-zone independent)."""
    return F.unix_micros(_col(ts))


def arrival_day(ts: Column | str) -> Column:
    """The UTC day of a timestamp."""
    return F.date_from_unix_date(F.floor(logged_micros(ts) / _MICROS_PER_DAY).cast("int"))


def raw_texts_for_day(day: _dt.date) -> list[str]:
    """Every exact raw text that :func:`log_day` reads as ``day``.

    With :func:`raw_prefix_for_day` this gives a predicate on the raw column
    that Parquet can push down (``IN`` plus ``StartsWith``), so a one-day job
    skips row groups of other days instead of parsing the whole log.
    """
    d, m, y = day.day, day.month, day.year
    texts = {day.isoformat()}
    for dd in {f"{d}", f"{d:02d}"}:
        for mm in {f"{m}", f"{m:02d}"}:
            texts.add(f"{dd}/{mm}/{y:04d}")
    return sorted(texts)


def raw_prefix_for_day(day: _dt.date) -> str:
    """Prefix of raw texts that carry ``day`` followed by a time of day."""
    return day.isoformat() + " "


def raw_days_filter(raw: Column | str, days: list[_dt.date]) -> Column:
    """The same pre-filter for any number of days: a range of text for each run of consecutive days, plus day-first texts."""
    raw, one = _col(raw), _dt.timedelta(days=1)
    chosen = set(days)
    firsts = sorted(d for d in chosen if d - one not in chosen)
    lasts = sorted(d for d in chosen if d + one not in chosen)
    found = raw.isin(sorted({text for day in chosen for text in raw_texts_for_day(day)}))
    for first, last in zip(firsts, lasts):
        # A time of day follows after a blank, with digits, which sort before the letter.
        found = found | raw.between(first.isoformat(), f"{last.isoformat()} T")
    return found


def raw_day_filter(raw: Column | str, day: _dt.date) -> Column:
    """Pushdown-friendly pre-filter on raw date text for one day.

    It keeps a superset of the rows of ``day`` (texts with a malformed time
    part are still rejected afterwards by :func:`log_day`).
    """
    raw = _col(raw)
    return raw.isin(raw_texts_for_day(day)) | raw.startswith(raw_prefix_for_day(day))


def today() -> _dt.date:
    """The current day in UTC."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def as_date(value: _dt.date | str) -> _dt.date:
    """A parameter given as a date or as ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def duckdb_log_day(raw: str) -> str:
    """The same day parse as :func:`log_day`, as DuckDB SQL over column ``raw``.

    Used by the reference SQL that tests state query results with.
    """
    return (
        f"(CASE WHEN regexp_full_match({raw}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN CAST(try_strptime(substr({raw}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({raw}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({raw}, '%d/%m/%Y') AS DATE) END)"
    )
