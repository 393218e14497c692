"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class TimeRange:
    """A half-open UTC interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime = datetime.max.replace(tzinfo=UTC)

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> TimeRange:
        """Create a range covering the UTC dates from ``first_day`` to ``last_day``, inclusive."""
        start, last_day_start = (
            datetime(day.year, day.month, day.day, tzinfo=UTC)
            for day in (first_day, last_day)
        )
        return (
            cls(start)
            if last_day == date.max
            else cls(start, last_day_start + timedelta(days=1))
        )

    def overlaps(self, other: TimeRange) -> bool:
        """Return whether this range overlaps ``other``."""
        return self.start < other.end and other.start < self.end

    def covers(self, other: TimeRange) -> bool:
        """Return whether this range fully contains ``other``."""
        return self.start <= other.start and other.end <= self.end

    def holds(self, timestamp: Column | str) -> Column:
        """Return a predicate that is true when ``timestamp`` falls within this range."""
        return (_to_column(timestamp) >= self.start) & (
            _to_column(timestamp) < self.end
        )


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (to_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def whole(dividend: Column, divisor: int | Column) -> Column:
    """Floor-divide ``dividend`` by ``divisor``, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def time_bucket_index(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the epoch."""
    return whole(unix_micros(timestamp), bucket_micros)


def period_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``bucket_micros``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(bucket_micros)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def to_local_time(
    timestamp: Column | str, timezone_col: Column | str | None = None
) -> Column:
    """Convert ``timestamp`` to wall-clock time (TIMESTAMP_NTZ) in the zone from ``timezone_col``, or UTC if omitted."""
    micros = unix_micros(
        timestamp
        if timezone_col is None
        else from_utc_timestamp(timestamp, _to_column(timezone_col))
    )
    return (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '0.000001' SECOND") * micros
    )


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the maximum value of ``timestamp_col``, or None if ``df`` is empty."""
    return from_micros(df.agg(unix_micros(F.max(timestamp_col))).first()[0])


def get_time_range(df: DataFrame, timestamp_col: Column | str) -> TimeRange | None:
    """Return the smallest range containing every value of ``timestamp_col``, or None if ``df`` is empty."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(timestamp_col)), unix_micros(F.max(timestamp_col))
    ).first()
    return (
        None
        if min_micros is None
        else TimeRange(from_micros(min_micros), from_micros(max_micros + 1))
    )


def get_distinct_days(df: DataFrame, timestamp_col: Column | str) -> set[date | None]:
    """Collect the distinct UTC dates in ``timestamp_col``. The result is small regardless of row count."""
    return {row[0] for row in df.select(utc_day(timestamp_col)).distinct().collect()}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
