"""Parse ticker JSON objects with the fixed schema.

A missing or unparseable field is null and does not affect other fields. All fields are null unless
the text is one complete JSON object. A fast path parses simple, well-formed objects only once.
The rare remaining texts are fully validated, reduced to the requested fields and parsed again.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.jsontext import (
    STRICT_JSON_OPTIONS,
    UNLIMITED_JSON_OPTIONS,
    is_json,
    items,
    member_names,
    starts_like_object,
)
from quotemill.functions.lambdas import let
from quotemill.functions.numeric import clip
from quotemill.schema import INTEGER_FIELDS, TICKER_FIELDS

_CORRUPT_RECORD_FIELD = "flaw"

# Matches an object whose only closing brace ends the text and that has no very long exponent.
_PLAIN_OBJECT = r"\A\{[^}eE]*(?:[eE](?![-+,\d]{5})[^}eE]*)*+\}\s*\z"

# Matches a number or array that Spark's JSON parser has reserialized for a string field.
_RESERIALIZED_VALUE = r'\A(?:\[|(?:[-.\dE]+|"-?Infinity")\z)'

# Captures sign, integer part, fraction and exponent. Digits beyond 48 cannot affect a typed value.
_NUMBER = r'\A"?([-+]?)(?=\.?\d)0*+(\d*+)\.?(\d*+)(?:[eE]([-+]?\d++))?"?\z'
_MAX_DIGITS = 48

# Epoch milliseconds of up to 14 digits stay within the supported timestamp range.
_INTEGER = r"(?:-1|0|[1-9]\d{0,13}+)"
_SIMPLE_STRING = r'"[-.\w]*+"'
_KNOWN_FIELDS = ", ?".join(
    f'"{field}": ?{_INTEGER if field in INTEGER_FIELDS else _SIMPLE_STRING}'
    for field in TICKER_FIELDS
)
_EXTRA_FIELD = rf', ?"(?!symbol"|closeTime")\w++": ?(?:{_SIMPLE_STRING}|{_INTEGER}|true|false|null)'
_STANDARD_LAYOUT = rf"\A\{{{_KNOWN_FIELDS}(?:{_EXTRA_FIELD})*+\}}\z"


def has_standard_layout(text: Column) -> Column:
    """Return whether ``text`` has all fields in exchange order with simple values; never null.

    A match is valid JSON with a symbol and a close time. This check is much cheaper than parsing.
    """
    return F.coalesce(text.rlike(_STANDARD_LAYOUT), F.lit(False))


def parse_fast_path(text: Column, schema: StructType) -> Column:
    """Parse a simple object, appending a corrupt-record field; return null for other input."""
    is_plain = text.rlike(_PLAIN_OBJECT) & F.is_valid_utf8(text)
    return F.when(is_plain, _read(text, schema, STRICT_JSON_OPTIONS))


def parse_with_fallback(
    text: Column, fast_result: Column, schema: StructType
) -> Column:
    """Return ``fast_result`` if valid, else sanitize and reparse ``text`` with the same schema."""
    is_valid = fast_result.isNotNull() & fast_result[_CORRUPT_RECORD_FIELD].isNull()
    if "symbol" in schema.names:
        is_valid &= ~fast_result["symbol"].rlike(_RESERIALIZED_VALUE)
    fallback = _read(
        sanitize_json_object(text, schema.names), schema, UNLIMITED_JSON_OPTIONS
    )
    return F.when(is_valid, fast_result).when(
        starts_like_object(text) & is_json(text), fallback
    )


def drop_corrupt_record_field(parsed: Column) -> Column:
    """Drop the corrupt-record field from a parsed struct."""
    return parsed.dropFields(_CORRUPT_RECORD_FIELD)


def parse_each(texts: Column, schema: StructType) -> Column:
    """Parse every JSON string in an array, using the fallback where needed."""
    fast_results = F.transform(
        texts,
        lambda text: F.struct(
            text.alias("text"), parse_fast_path(text, schema).alias("first")
        ),
    )
    return F.transform(
        fast_results,
        lambda item: parse_with_fallback(item["text"], item["first"], schema),
    )


def sanitize_json_object(valid_object: Column, fields: Sequence[str]) -> Column:
    """Build an equivalent JSON object with only the last top-level value of each of ``fields``.

    This removes input that Spark's parser mishandles. The parser keeps the earlier value of a
    duplicate key if the last is unparseable, reserializes non-string symbols, and fails or takes
    minutes on long keys, deep nesting and numbers such as 1e99999999.
    """

    def format_member(field: Column, value: Column) -> Column:
        as_string = F.regexp_replace(F.to_json(F.array(value)), r"\A\[|\]\z", "")
        symbol = F.when(value.startswith('"') | (value == "null"), value).otherwise(
            as_string
        )
        sanitized = (
            F.when(field == "symbol", symbol)
            .when(value.startswith("[") | value.startswith("{"), "false")
            .when(
                value.rlike(rf".{{{_MAX_DIGITS}}}|[eE][-+,\d]{{4}}"),
                _shorten_number(value),
            )
            .otherwise(value)
        )
        return F.when(
            value.isNotNull(), F.concat(F.lit('"'), field, F.lit('":'), sanitized)
        )

    def rebuild_object(members: Column) -> Column:
        def get_last_values(reversed_keys: Column) -> Column:
            positions = F.transform(
                field_names, lambda field: F.array_position(reversed_keys, field)
            )
            return F.transform(
                positions, lambda n: F.get(members, F.size(members) + 1 - 2 * n)
            )

        values = let(F.reverse(member_names(members)), get_last_values)
        object_body = F.concat_ws(",", F.zip_with(field_names, values, format_member))
        return F.concat(F.lit("{"), object_body, F.lit("}"))

    field_names = F.split(F.lit(",".join(fields)), ",")
    return let(items(valid_object), rebuild_object)


def _shorten_number(value: Column) -> Column:
    """Shorten a numeric literal without changing its typed value; leave other values unchanged."""

    def format_scientific(parts: Column) -> Column:
        sign, integer_part, fraction, exponent = (parts[group] for group in range(4))
        digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
        power = F.coalesce(exponent.try_cast("double"), F.lit(0))
        power = clip(power + F.length(digits) - F.length(fraction), 99).cast("int")
        return F.format_string(
            '"%s0.%se%d"', sign, F.left(digits, F.lit(_MAX_DIGITS)), power
        )

    without_commas = F.translate(value, ",", "")
    parts = F.split(F.regexp_replace(without_commas, _NUMBER, "$1;$2;$3;$4"), ";")
    return (
        F.when(value.rlike(r"\A-?\d++\z"), F.left(value, F.lit(_MAX_DIGITS)))
        .when(without_commas.rlike(_NUMBER), let(parts, format_scientific))
        .otherwise(value)
    )


def _read(text: Column, schema: StructType, options: Mapping[str, str]) -> Column:
    read_schema = StructType(list(schema)).add(_CORRUPT_RECORD_FIELD, "string")
    return F.from_json(
        text,
        read_schema,
        {**options, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )
