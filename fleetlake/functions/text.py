"""String expressions. Whitespace is as defined by Unicode, including tabs and no-break spaces."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    repeat,
    rtrim,
    substr,
    trim,
    upper,
    when,
)

from fleetlake.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an ASCII integer with optional sign and space padding; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_filled(text: ColumnOrName) -> Column:
    """Check that ``text`` is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def strip(text: ColumnOrName) -> Column:
    return trim(text, lit(WHITE_SPACE))


def strip_start(text: ColumnOrName) -> Column:
    return ltrim(text, lit(WHITE_SPACE))


def strip_end(text: ColumnOrName) -> Column:
    return rtrim(text, lit(WHITE_SPACE))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character of the string (not of each word) and lowercase the rest."""
    return concat(upper(F.substring(text, 1, 1)), lower(substr(text, lit(2))))


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring case for ASCII letters only."""
    return as_column(text).rlike(rf"(?i)^{re.escape(expected)}\z")


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring ASCII case only."""
    return as_column(text).rlike(f"(?i){re.escape(substring)}")


def joined_line(*values: ColumnOrName, separator: str = ",") -> Column:
    """Concatenate values into a delimited line without quoting; nulls become empty fields."""
    fields = [coalesce(as_column(value).cast("string"), lit("")) for value in values]
    return concat_ws(separator, *fields)


def mask_parameters(text: ColumnOrName) -> Column:
    """Mask parameter values: everything after an ``=`` up to the next whitespace."""
    return regexp_replace(text, f"=[^{WHITE_SPACE}]++", "=****")


def mask_identifier(text: ColumnOrName, visible: int = 4) -> Column:
    """Replace all but the last ``visible`` characters with asterisks."""
    mask_length = greatest(length(text) - visible, lit(0))
    return concat(repeat(lit("*"), mask_length), substr(text, mask_length + 1))
