"""Date and time expressions for ``timestamp_ntz`` values in UTC.

Values are never converted to zoned timestamps, so the session time zone has no effect. The
parsers validate the exact format first, because Spark's built-in parsers are far more lenient.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    floor,
    get,
    least,
    lit,
    month,
    pmod,
    regexp_replace,
    substring_index,
    translate,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from fleetlake.functions.columns import ColumnOrName, as_column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d"
_TRACKER_TIME_PATTERN = (
    rf"^{_YEAR_PATTERN}-\d\d-\d\dT{_TIME_OF_DAY_PATTERN}\.\d{{1,6}}(?:Z|\+0000)\z"
)
_DASHED_TIME_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}\z"
_DOTTED_TIME_PATTERN = rf"^\d\d\.\d\d\.{_YEAR_PATTERN} {_TIME_OF_DAY_PATTERN}\z"

_EPOCH = date(1970, 1, 1)
_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def midnight(day: date) -> Column:
    return lit(day).cast("timestamp_ntz")


def is_yesterday_or_today(time: ColumnOrName, today: date) -> Column:
    """Check whether ``time`` falls within the two-day window of a daily incremental load."""
    time, one_day = as_column(time), timedelta(days=1)
    return (time >= midnight(today - one_day)) & (time < midnight(today + one_day))


def tracker_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.f`` (1 to 6 digits) plus ``Z`` or ``+0000``; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TRACKER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def dashed_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DASHED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def dotted_time(text: ColumnOrName) -> Column:
    """Strictly parse ``dd.MM.yyyy HH:mm:ss``; null if invalid."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    timestamp_text = concat(iso_date, text.substr(11, 9))
    return when(
        text.rlike(_DOTTED_TIME_PATTERN), timestamp_text.try_cast("timestamp_ntz")
    )


def format_dotted_time(time: ColumnOrName) -> Column:
    """Format a timestamp as ``dd.MM.yyyy HH:mm:ss``."""
    text = as_column(time).cast("string")
    return regexp_replace(
        text, rf"^(\d+)-(\d\d)-(\d\d) ({_TIME_OF_DAY_PATTERN}).*", "$3.$2.$1 $4"
    )


def berlin_to_utc(local_time: ColumnOrName) -> Column:
    """Convert Berlin local time to UTC, treating the DST gap as UTC+1 and the overlap as UTC+2."""
    return convert_timezone(lit("Europe/Berlin"), lit("UTC"), local_time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(time: ColumnOrName) -> Column:
    return seconds_between(midnight(_EPOCH), time)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in 24-hour days, rounded down: minus one hour gives -1."""
    shifted_epoch = midnight(_EPOCH) + (as_column(end) - as_column(start))
    return unix_date(date_of(shifted_epoch)).cast("bigint")


def working_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count business days (Monday to Friday) from ``start`` (inclusive) to ``end`` (exclusive).

    If the end date precedes the start date, the count is negated; the start date is still
    inclusive and the end date exclusive. Holidays are not taken into account.
    """
    start_day = unix_date(date_of(start))
    end_day = unix_date(date_of(end))
    reverse_offset = (end_day < start_day).cast("int")
    return _working_days_before(end_day + reverse_offset) - _working_days_before(
        start_day + reverse_offset
    )


def _working_days_before(epoch_day: Column) -> Column:
    days_since_monday = epoch_day + _EPOCH.weekday()
    return 5 * floor(days_since_monday / 7) + least(pmod(days_since_monday, 7), lit(5))


def date_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def date_key(time: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    day = date_of(time)
    return year(day) * 10_000 + month(day) * 100 + F.day(day)


def week_label(time: ColumnOrName) -> Column:
    """Format as calendar year and ISO week, as price reports expect: 2024-12-30 gives ``2024_1``."""
    day = date_of(time)
    return concat(year(day), lit("_"), weekofyear(day))


def month_label(time: ColumnOrName) -> Column:
    """Format the month as ``yyyy_MM``."""
    return translate(substring_index(date_of(time).cast("string"), "-", 2), "-", "_")


def weekday_name(time: ColumnOrName) -> Column:
    return get(lit(_WEEKDAYS), weekday(date_of(time)))


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_of(time), "week")


def month_start(time: ColumnOrName) -> Column:
    return trunc(date_of(time), "month")
