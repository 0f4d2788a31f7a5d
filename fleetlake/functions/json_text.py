"""Strict JSON parsing for string columns.

On its own, ``from_json`` ignores trailing content, accepts single quotes, returns partially parsed
records and reformats numbers. These expressions guard against those behaviours.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_like,
    regexp_replace,
    try_element_at,
    when,
)

from fleetlake.functions.columns import ColumnOrName, let

# By default the parser rejects strings over 20 million characters and numbers over 1000 digits.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}

_STRICT_OPTIONS = {
    **UNLIMITED_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER_PATTERN = r"(?:0|-?[1-9]\d*+)(?![.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NON_INTEGER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*[,\]}}])'
_BRACKETED_STRING_PATTERN = r':\s*+"(?=\[|\\u005[bB])'

# A random token that will not occur in the input data, like a multipart message boundary.
_SENTINEL = f"seal{uuid.uuid4().hex}"


def parse_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; return null unless it is exactly one JSON value of that type.

    Supports structs, string maps and string arrays. The input is wrapped in an array and followed
    by a sentinel, which ends up at index 1 only if the input is exactly one value. The sentinel is
    also the array's key, so the input cannot close the array early and reopen it.
    """
    is_struct = data_type.startswith("struct<")
    is_array = data_type.startswith("array<")
    element_type = (
        data_type.replace("<", f"<{_SENTINEL} string, ", 1) if is_struct else data_type
    )
    sentinel_json = (
        f'["{_SENTINEL}"]' if is_array else f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
    )
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    parsed = from_json(
        wrapped, f"{_SENTINEL} array<{element_type}>, corrupt string", _STRICT_OPTIONS
    )

    def unwrap_value(wrapper: Column) -> Column:
        value = get(wrapper[_SENTINEL], 0)
        second = get(wrapper[_SENTINEL], 1)
        has_sentinel = (get(second, 0) if is_array else second[_SENTINEL]) == _SENTINEL
        result = value.dropFields(_SENTINEL) if is_struct else value
        return when(has_sentinel & wrapper["corrupt"].isNull(), result)

    return let(parsed, unwrap_value)


def last_value(json_map: Column, key: Column) -> Column:
    """Look up ``key`` in a JSON object parsed as a map, taking the last value of a duplicate key."""
    matching_entries = F.filter(
        map_entries(json_map), lambda entry: entry["key"] == key
    )
    return try_element_at(matching_entries, lit(-1))["value"]


def is_json_array(text: ColumnOrName, key: Column, value: Column) -> Column:
    """Check whether ``value``, the ``last_value`` of ``key`` in ``text``, is a JSON array.

    The parser returns both arrays and strings as text. In the rare case that a document has string
    values starting with a bracket, they are prefixed with a space and the document is reparsed.
    """
    disambiguated = regexp_replace(text, _BRACKETED_STRING_PATTERN, "$0 ")
    reparsed_value = last_value(parse_strict(disambiguated, "map<string, string>"), key)
    is_ambiguous = regexp_like(text, lit(_BRACKETED_STRING_PATTERN))
    return value.startswith("[") & (~is_ambiguous | reparsed_value.startswith("["))


def keep_number_text(text: ColumnOrName) -> Column:
    """Quote numbers that the parser would reformat, so that ``1.50`` is preserved verbatim."""
    return regexp_replace(text, _NEXT_NON_INTEGER_PATTERN, '$1"$2"')


def parse_array_elements(array_json: Column) -> Column:
    """Parse a JSON array into one string per element; only objects start with a brace.

    The input must be compact JSON, as the parser returns it for a field declared as a string.
    Returns null if the input is not an array.
    """
    disambiguated = regexp_replace(array_json, r'([\[,])"\{', '$1" {')
    return when(
        array_json.startswith("["), parse_strict(disambiguated, "array<string>")
    )


def parse_element_struct(element: Column, schema: str) -> Column:
    """Parse an element from ``parse_array_elements`` as a struct; return null for non-objects."""
    return when(element.startswith("{"), from_json(element, schema, _STRICT_OPTIONS))
