"""Strict JSON parsing, with a fast path for schema-conforming documents and a general fallback.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
parsed as the first element of an array whose second element holds the input's hash as a sentinel.
The sentinel only ends up in that position if there is no trailing content.
"""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Captures a number's sign, integer part, fractional part and exponent.
_NUMBER_PARTS_PATTERN = r"\A\s*+([+-]?)(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"

# Short ASCII numbers without an exponent, which parse unambiguously.
_PLAIN_NUMBER_PATTERN = r"-?\d{1,20}+(?:\.\d{1,20}+)?"

# Captures the text from the previous match to the next unquoted JSON number, and that number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)

# Cap on digit count and exponent, beyond what any decimal type can represent.
_MAX_DECIMAL_DIGITS = 40

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def extract_path_strict(
    text: Column, path: str, data_type: str, number_key: str
) -> Column:
    """Extract a path such as ``.hours`` directly as a Spark type, if the JSON fully conforms.

    Returns null if the path is missing or any part of the input is nonconforming; use the slower
    `parse_document` as a fallback. ``number_key`` is the key of the decimal fields in
    ``data_type``. Its values must be null or plain numbers to conform.
    """
    keys = path.split(".")[1:]
    for key in reversed(keys[1:]):
        data_type = f"struct<{key} {data_type}>"
    schema = f"sealed array<struct<{keys[0]} {data_type}, seal long>>, misfit string"
    sentinel = F.xxhash64(text)
    suffix = F.concat(F.lit(',{"seal":'), sentinel.cast("string"), F.lit("}]}"))
    parsed = F.from_json(
        F.concat(F.lit('{"sealed":['), text, suffix), schema, _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(root: Column) -> Column:
        is_valid = root["misfit"].isNull() & (
            F.get(root["sealed"], 1)["seal"] == sentinel
        )
        return F.when(is_valid, reduce(getitem, keys, F.get(root["sealed"], 0)))

    # Only pass plain numbers to `from_json`: it would parse "1,5" as 15 and spend minutes on a huge
    # exponent. Unicode escapes are rejected because they could hide the key from this check.
    plain_value_pattern = (
        rf'(?:null|{_PLAIN_NUMBER_PATTERN}|"{_PLAIN_NUMBER_PATTERN}")\s*+[,}}]'
    )
    is_plain = ~text.contains("\\u") & ~text.rlike(
        rf'"{number_key}"\s*+:\s*+(?!{plain_value_pattern})'
    )
    return F.when(is_plain, F.get(F.transform(F.array(parsed), extract_if_valid), 0))


def quote_numbers(text: Column) -> Column:
    """Quote JSON numbers so that parsers cannot round them. Invalid JSON remains invalid."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def parse_document(text: Column) -> Column:
    """Parse exactly one JSON value for use with `extract_path`; return null for any other input."""
    sentinel = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(parsed), lambda x: F.try_variant_get(x, "$[1]", "long") == sentinel
    )
    return F.get(validated, 0)


def extract_path(document: Column, path: str, data_type: str) -> Column:
    """Extract a path such as ``.hours`` as a Spark type.

    Keys are case-sensitive. Missing or mistyped fields become null without affecting the others.
    """
    return F.try_variant_get(document, f"$[0]{path}", data_type)


def is_object(document: Column) -> Column:
    """Return whether a document is a JSON object; never null."""
    return extract_path(document, "", "struct<unused string>").isNotNull()


def has_value(document: Column, path: str) -> Column:
    """Return whether a path exists and has a non-null value; never null."""
    return extract_path(document, path, "string").isNotNull()


def is_number(text: Column) -> Column:
    """Return whether a string is a decimal number, with or without an exponent."""
    return text.rlike(rf"\A\s*{NUMBER_PATTERN}\s*\z")


def parse_exact_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero; return null on invalid input or overflow.

    Numbers that are not short and plain are first truncated to the digits that can affect the
    result, so the cost stays linear in the input length.
    """
    parts = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sign, integer_part, fraction, exponent = parts
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    power = (
        F.zeroifnull(exponent.try_cast("double"))
        + F.length(digits)
        - F.length(fraction)
    )
    power = F.greatest(
        F.least(power, F.lit(_MAX_DECIMAL_DIGITS)), F.lit(-_MAX_DECIMAL_DIGITS)
    ).cast("int")
    bounded = F.format_string(
        "%s0.%se%d", sign, F.substring(digits, 1, _MAX_DECIMAL_DIGITS), power
    )
    return (
        F.when(text.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}\z"), text)
        .when(is_number(text), F.when(digits == "", "0").otherwise(bounded))
        .try_cast(decimal_type)
    )
