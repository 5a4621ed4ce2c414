"""Strict parsing of JSON objects.

By default, ``from_json`` accepts single quotes, ``NaN``, invalid UTF-8 and trailing content after the
first value. These functions return NULL unless the payload is exactly one well-formed object.
Keys are case-sensitive, and the last value is used for duplicate keys.

The parser also rounds numbers and rejects very long keys and very deep nesting, even in fields
that were not requested. The text is preprocessed to work around these limitations.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName, as_column
from gatetally.functions.text import decode_utf8

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'

# Regex patterns for JSON tokens and for arrays or objects with no nested containers.
_SPACE = r"[ \t\n\r]*+"
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_STRING = f'"{_CHARACTER}*+"'
_NUMBER = r"(?<!\d)-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SCALAR = f"{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_MEMBER = f"{_SPACE}{_STRING}{_SPACE}:{_SCALAR}"
_FLAT_CONTAINER = rf"(?:\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}})"
_VALUE_END_LOOKAHEAD = rf"(?={_SPACE}[,\]}}])"

# Text shorter than this cannot exceed any parser limit.
_SAFE_LENGTH = 990
# Each nesting level takes a pass over the text, so without a limit one malicious message could stall a stream.
_MAX_NESTING_DEPTH = 10_000


def json_members(payload: ColumnOrName, names: Sequence[str]) -> Column:
    """Extract the named fields into a struct of strings. Strings are unescaped; other values stay as JSON text.

    As a fast path, payloads with exactly these fields, in order, as strings without escapes are split on
    quotes. This covers nearly all real traffic and is about a third cheaper than the general parser.
    """
    text = decode_utf8(payload)
    raw_text = as_column(payload).cast("string")
    fields_pattern = ", ?".join(
        f'"{re.escape(name)}": ?{_UNESCAPED_STRING}' for name in names
    )
    fast_path_fields = [
        F.substring_index(
            F.substring_index(raw_text, '"', 4 * position), '"', -1
        ).alias(name)
        for position, name in enumerate(names, start=1)
    ]
    use_fast_path = text.rlike(rf"^\{{{fields_pattern}\}}\z")
    return F.when(use_fast_path, F.struct(*fast_path_fields)).otherwise(
        _parse_raw_members(text, names)
    )


def json_values(payload: ColumnOrName, names: Sequence[str]) -> Column:
    """Extract the named fields into a struct of variants, preserving their JSON types."""
    return _parse_object_with_fallback(decode_utf8(payload), names, "variant")


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise NULL."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]


def _replace_tokens(
    text: Column, token_pattern: str, replacement: Column | str
) -> Column:
    """Replace matches of ``token_pattern`` outside JSON strings. The replacement can refer to the match as ``$2``."""
    pattern = rf'\G((?:(?!{token_pattern})(?:{_STRING}|[^"]))*+)({token_pattern})'
    return F.regexp_replace(
        text, F.lit(pattern), F.concat(F.lit("$1"), F.lit(replacement))
    )


def _parse_raw_members(text: Column, names: Sequence[str]) -> Column:
    """Parse the named fields as strings, preserving the original text of numbers.

    Before parsing, numbers are quoted and wrapped in a marker. The marker is a hash of the text, so it
    cannot collide with the content.
    """

    def parse(marker: Column) -> Column:
        prefix = F.concat(F.lit('"'), marker)
        suffix = F.concat(marker, F.lit('"'))
        quoted = _replace_tokens(
            text, _NUMBER + _VALUE_END_LOOKAHEAD, F.concat(prefix, F.lit("$2"), suffix)
        )

        def strip_markers(parsed: Column) -> Column:
            fields = [
                reduce(F.replace, (prefix, suffix, marker), parsed[name]).alias(name)
                for name in names
            ]
            return F.when(marker.isNull() | parsed.isNull(), parsed).otherwise(
                F.struct(*fields)
            )

        return _evaluate_once(
            _parse_object_with_fallback(F.coalesce(quoted, text), names, "string"),
            strip_markers,
        )

    # If the text contains no numbers, the marker is NULL and the rewrite is skipped.
    return _evaluate_once(
        F.when(
            text.rlike(rf"\d{_VALUE_END_LOOKAHEAD}"),
            F.concat(F.lit("<"), F.md5(text), F.lit(">")),
        ),
        parse,
    )


def _parse_object_with_fallback(
    text: Column, names: Sequence[str], field_type: str
) -> Column:
    def parse(json_text: Column) -> Column:
        return _parse_single_object(json_text, names, field_type)

    def parse_or_shrink(raw: Column) -> Column:
        return F.coalesce(
            parse(raw),
            F.when(
                F.length(raw) > _SAFE_LENGTH, _evaluate_once(_shrink_json(raw), parse)
            ),
        )

    return _evaluate_once(text, parse_or_shrink)


def _shrink_json(text: Column) -> Column:
    """Replace oversized keys and numbers with placeholders and nested containers with null.

    Valid JSON stays valid, and malformed JSON stays malformed.
    """
    levels = F.sequence(F.lit(1), F.least(F.length(text), F.lit(_MAX_NESTING_DEPTH)))
    text = _replace_tokens(
        text, f'"{_CHARACTER}{{{_SAFE_LENGTH},}}+"(?={_SPACE}:)', '""'
    )
    text = _replace_tokens(
        text,
        rf"(?<![\d.eE+-])(?=[\d.eE+-]{{{_SAFE_LENGTH}}}){_NUMBER}{_VALUE_END_LOOKAHEAD}",
        " 0.0",
    )

    def collapse_innermost(acc: Column, _: Column) -> Column:
        collapsed = _replace_tokens(
            acc[0], _FLAT_CONTAINER + _VALUE_END_LOOKAHEAD, "null"
        )
        return F.when(acc[0] == acc[1], acc).otherwise(F.array(collapsed, acc[0]))

    return F.aggregate(levels, F.array(text, F.lit("")), collapse_innermost)[0]


def _parse_single_object(text: Column, names: Sequence[str], field_type: str) -> Column:
    record_schema = (
        "struct<" + ", ".join(f"`{name}`: {field_type}" for name in names) + ">"
    )

    def parse(prefix: str, suffix: str, schema: str) -> Column:
        return F.from_json(
            F.concat(F.lit(prefix), text, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
        )

    # The parser stops at a closing bracket and continues after an error in a requested field. With no fields
    # requested, only a single well-formed object parses both inside an array and inside an object.
    is_single_element = F.size(parse("[", "]", "array<struct<>>")) == 1
    is_well_formed = (
        is_single_element & parse('{"v":', "}", "fault string")["fault"].isNull()
    )

    # The two validation parses are needed only if the main parse hit an error or may have stopped early.
    def extract_single_object(parsed: Column) -> Column:
        is_clean_parse = parsed["fault"].isNull() & ~text.contains("]")
        return F.when(
            (F.size(parsed["v"]) == 1) & (is_clean_parse | is_well_formed),
            F.get(parsed["v"], 0),
        )

    return _evaluate_once(
        parse('{"v":[', "]}", f"v array<{record_schema}>, fault string"),
        extract_single_object,
    )
