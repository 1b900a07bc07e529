"""Strict parsing of JSON payloads with ``from_json``.

By default, ``from_json`` ignores trailing content after the first object and replaces invalid
UTF-8. When reading values as strings, it also conflates ``7`` with ``"7"`` and normalises ``1.50``
to ``1.5``. These helpers preprocess a payload so that this information survives parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON has no literals for these numbers, so they are serialised as strings.
NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

SENTINEL_FIELD = "~end of payload~"
STRING_MARKER = "'"

_WHITE_SPACE = " \t\r\n"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'


def sentinel_value(payload: Column) -> Column:
    """Hash the payload for :data:`SENTINEL_FIELD`, since a payload cannot contain its own hash."""
    return F.xxhash64(payload)


def append_sentinel(payload: Column) -> Column:
    """Return the payload as a string with :data:`SENTINEL_FIELD` added before its closing brace.

    The field parses at the top level only if the first object spans the whole payload. The result
    is null if the payload is not valid UTF-8 or does not end in a closing brace.
    """
    text = payload.cast("string")
    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.btrim(text, F.lit(_WHITE_SPACE))
    )
    raw_bytes = trimmed.cast("binary")
    unclosed_json = F.substring(raw_bytes, 1, F.length(raw_bytes) - 1).cast("string")
    # An object with no quotes has no fields, so the sentinel needs no leading comma.
    sentinel_key = F.when(text.contains('"'), f',"{SENTINEL_FIELD}":').otherwise(
        f'"{SENTINEL_FIELD}":'
    )
    with_sentinel = F.concat(
        unclosed_json, sentinel_key, sentinel_value(payload).cast("string"), F.lit("}")
    )
    return F.when(trimmed.endswith("}") & F.is_valid_utf8(text), with_sentinel)


def quote_numbers(json_text: Column, marker: Column) -> Column:
    """Quote every JSON number, preserving its original text between ``marker`` delimiters."""
    replacement = F.format_string('$1"~%s~$2~%s~"', marker, marker)
    return F.regexp_replace(json_text, F.lit(_NEXT_NUMBER_PATTERN), replacement)


def unquote_numbers(text: Column, marker: Column) -> Column:
    """Undo :func:`quote_numbers` in a value that was parsed as a string."""
    return F.regexp_replace(
        text, F.format_string('"?~%s~([^~]+)~%s~"?', marker, marker), F.lit("$1")
    )


def mark_strings(json_text: Column) -> Column:
    """Prefix every JSON string, including field names, with :data:`STRING_MARKER`.

    When a value in the marked document is parsed as a string (a "token"), its first character
    identifies its JSON type.
    """
    return F.regexp_replace(json_text, _JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')


def strip_string_marker(token: Column) -> Column:
    """Remove the leading :data:`STRING_MARKER` from a string token."""
    return F.substr(token, F.lit(len(STRING_MARKER) + 1))


def json_type(token: Column) -> Column:
    """Return ``string``, ``object``, ``array``, ``boolean`` or ``number``; null for JSON null."""
    return (
        F.when(token.startswith(STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.isNotNull(), "number")
    )
