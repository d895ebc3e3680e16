"""Lenient parsers for string columns. Invalid values become null and never fail a job.

The `_sql` functions take and return SQL expression strings, so catalog views can use them too.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_make_timestamp_ntz, when

from funnelhouse.functions.columns import ColumnOrName, as_column

# Spark's casts accept more than the sources allow (tabs, time zones, bare years), so validate the
# format first. This also avoids an exception inside the cast for every invalid value.
_PLAIN_ID_PATTERN = r"^\d{1,18}\z"
_DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_LOAD_TIMESTAMP_PATTERN = r"^\d{12}[0-5]\d"
_TIMESTAMP_UP_TO_DAY_28_PATTERN = (
    r"^\d{4}(0[1-9]|1[0-2])(0[1-9]|1\d|2[0-8])([01]\d|2[0-3])[0-5]\d[0-5]\d"
)
_ISO_TIMESTAMP_PATTERN = r"^ *\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)? *\z"

# Start and length of year, month, day, hour, minute and second in yyyyMMddHHmmss.
_LOAD_TIMESTAMP_FIELDS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches a JSON object containing only nulls and printable ASCII strings without escapes, so every
# quote is a string delimiter. The size limit keeps the regex recursion shallow.
_PLAIN_STRING_PATTERN = r'"[ !#-\[\]-~]*+"'
_PLAIN_MEMBER_PATTERN = f"{_PLAIN_STRING_PATTERN}: ?(?:{_PLAIN_STRING_PATTERN}|null)"
_FLAT_OBJECT_PATTERN = (
    r"^\{" + f"{_PLAIN_MEMBER_PATTERN}(?:, ?{_PLAIN_MEMBER_PATTERN})*+" + r"\}\z"
)
_MAX_FLAT_BYTES = 1000


def parse_id(text: str) -> Column:
    """Parse a decimal string as a 64-bit id, rounding half away from zero.

    Surrounding spaces, a sign, leading zeros, a fraction and an exponent are allowed, so ' 12 ',
    '012', '12.0' and '1.2E1' all parse to the same id.
    """
    return expr(parse_id_sql(text))


def parse_id_sql(text: str) -> str:
    """Return the SQL expression for `parse_id`.

    The magnitude is checked as a double first because a decimal cast cannot handle huge exponents.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    return (
        f"CASE WHEN {text} RLIKE r'{_PLAIN_ID_PATTERN}' THEN try_cast({text} AS bigint) "
        f"WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' AND {magnitude} < 1e20 "
        f"THEN if({magnitude} < 0.1, 0, {_round_to_id_sql(text)}) END"
    )


def _round_to_id_sql(decimal_text: str) -> str:
    return f"try_cast(try_cast({decimal_text} AS decimal(19,0)) AS bigint)"


def scale_down_id_sql(number: str, digits: int) -> str:
    """Divide a large integer by 10**digits and round the result to an id.

    Shifting the decimal point in the string is exact. Dividing a 38-digit decimal would keep only
    six decimal places and round ...4999999 up to a half.
    """
    return _round_to_id_sql(f"string({number}) || 'E-{digits}'")


def parse_load_stamp(text: ColumnOrName) -> Column:
    """Parse the first 14 characters as yyyyMMddHHmmss, without time zone conversion."""
    text = as_column(text)
    fields = (
        text.substr(start, length).try_cast("int")
        for start, length in _LOAD_TIMESTAMP_FIELDS
    )
    return when(text.rlike(_LOAD_TIMESTAMP_PATTERN), try_make_timestamp_ntz(*fields))


def is_loaded_before(text: ColumnOrName, cutoff: datetime) -> Column:
    """Check whether the load timestamp is valid and earlier than `cutoff` truncated to seconds.

    Load timestamps sort lexicographically, so a scan can skip later files. Valid timestamps up to
    day 28 are recognized by regex; those later in the month must be parsed to validate the date.
    """
    text = as_column(text)
    is_valid = (
        text.rlike(_TIMESTAMP_UP_TO_DAY_28_PATTERN) | parse_load_stamp(text).isNotNull()
    )
    return (text < f"{cutoff:%Y%m%d%H%M%S}") & is_valid


def parse_iso_timestamp_sql(text: str) -> str:
    """Parse an ISO date with an optional time after a space or 'T'."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp_ntz) END"


def _parse_json_with_sentinel_sql(text: str, element_type: str) -> str:
    """Parse JSON as the first element of an array, followed by a sentinel holding its hash.

    Spark stops after the first JSON value and ignores trailing content. The sentinel is the second
    element only if the text is exactly one value, since the text cannot contain its own hash.
    """
    json_array = f"""concat('[', {text}, ',{{"seal":', xxhash64({text}), '}}]')"""
    return f"from_json({json_array}, 'array<{element_type}>', {_STRICT_JSON_OPTIONS})"


def is_malformed_sql(text: str) -> str:
    """Check whether the text is neither null, blank nor a single valid JSON value."""
    sentinel = f"""concat('{{"seal":', xxhash64({text}), '}}')"""
    is_valid = f"get({_parse_json_with_sentinel_sql(text, 'string')}, 1) <=> {sentinel}"
    return f"(trim({text}) <> '' AND NOT {is_valid}) IS TRUE"


def parse_json_sql(text: str, paths: Iterable[str]) -> str:
    """Parse JSON once so that `extract_json_text_sql` can read the given dotted paths.

    Each path must start with a different top-level key.
    """

    def to_ddl(path: str) -> str:
        name, _, subpath = path.partition(".")
        return f"{name}: struct<{to_ddl(subpath)}>" if subpath else f"{name}: string"

    return _parse_json_with_sentinel_sql(
        text, f"struct<{', '.join(map(to_ddl, paths))}, seal: string>"
    )


def extract_json_text_sql(text: str, parsed_json: str, path: str) -> str:
    """Extract a case-sensitive path as a string from `parsed_json`, the parsed form of `text`.

    The result is null for a JSON null, a missing path or malformed JSON. For duplicate keys, the
    last value is used.
    """
    is_valid = f"get({parsed_json}, 1).seal = string(xxhash64({text}))"
    return f"if({is_valid}, get({parsed_json}, 0).{path}, NULL)"


def is_flat_object_sql(text: str) -> str:
    """Check for a short JSON object that `extract_flat_json_text_sql` can read without a parser."""
    return f"(octet_length({text}) < {_MAX_FLAT_BYTES} AND {text} RLIKE r'{_FLAT_OBJECT_PATTERN}')"


def extract_flat_json_text_sql(text: str, key: str) -> str:
    """Extract a key's value from a flat JSON object using string functions.

    Equivalent to `extract_json_text_sql`, but avoids parser startup, the main cost for such objects.
    """
    after_key = f"""ltrim(substring_index({text}, '"{key}":', -1))"""
    value = f"""substr(substring_index({after_key}, '"', 2), 2)"""
    return f"""if(startswith({after_key}, '"'), {value}, NULL)"""
