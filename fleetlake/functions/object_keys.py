"""Helpers for object keys such as ``feed/year=2024/month=03/day=09/name_timestamp=….csv``."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from fleetlake.functions.columns import ColumnOrName, as_column

_DAY_PARTITION_PATTERN = r"year=\d+/month=\d+/day=\d+"
_DAY_PARTITION_FIELDS_PATTERN = (
    r"^year=0*([1-9]\d{0,3})/month=0*(\d\d?)/day=0*(\d\d?)\z"
)
_SAFE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"


def top_folder(key: ColumnOrName) -> Column:
    """Return the key's first path segment, which identifies its feed or dataset."""
    return substring_index(key, "/", 1)


def file_name(key: ColumnOrName) -> Column:
    return substring_index(key, "/", -1)


def parent_folder(key: ColumnOrName) -> Column:
    """Return the key's prefix through its last slash, or an empty string if it has no slash."""
    return left(key, length(key) - length(file_name(key)))


def stem(key: ColumnOrName) -> Column:
    """Return the file name before the upload timestamp; an input and its output share this stem."""
    return substring_index(file_name(key), "_timestamp", 1)


def day_folder_digits(key: ColumnOrName) -> Column:
    """Extract the digits of the key's first day partition verbatim; empty if there is none."""
    return regexp_replace(regexp_extract(key, _DAY_PARTITION_PATTERN, 0), r"\D", "")


def day_folder_date(key: ColumnOrName) -> Column:
    """Parse the key's first day partition, zero-padded or not; null if missing or invalid."""
    partition = regexp_extract(key, _DAY_PARTITION_PATTERN, 0)
    year, month, day = (
        regexp_extract(partition, _DAY_PARTITION_FIELDS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return when(
        year != "", concat_ws("-", lpad(year, 4, "0"), month, day).try_cast("date")
    )


def day_partition(day: ColumnOrName, year_digits: int = 4) -> Column:
    """Format a date column as a ``year=YYYY/month=MM/day=DD`` partition path."""
    path_format = f"year=%0{year_digits}d/month=%02d/day=%02d"
    partition_path = format_string(path_format, F.year(day), F.month(day), F.day(day))
    return when(as_column(day).isNotNull(), partition_path)


def day_partition_path(day: date) -> str:
    """Format a Python date as a ``year=YYYY/month=MM/day=DD`` partition path."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def safe_name(value: ColumnOrName) -> Column:
    """Sanitize a file or directory name, replacing unsafe names with a slug and an MD5 hash.

    Names taken from the data can be empty, too long for the file system or contain ``..``.
    """
    value = as_column(value)
    slug = regexp_replace(substring(value, 1, 40), "[^A-Za-z0-9]", "-")
    hashed_name = concat(slug, lit("~"), md5(value))
    return when(value.rlike(_SAFE_NAME_PATTERN), value).otherwise(hashed_name)
