"""Strict validation and lossless splitting of JSON text of any size and depth.

Spark's JSON functions are lenient: they ignore trailing content after the first value and
convert nested numbers through a double. They also fail on very long keys and numbers and on
deep nesting. These behaviours make them unsuitable for a price archive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.lambdas import let

# Reader options that disable Spark's extensions to the JSON standard and remove its limits.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
UNLIMITED_JSON_OPTIONS = STRICT_JSON_OPTIONS | dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_VALID_START_OF_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+("?)'

# A token follows any separators: a flat container, a string, another scalar, or a single bracket.
_FLAT_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}]'
_INNER_BRACKET = r"[\[{]|[\]}](?!\s*\z)"
_TOKEN = rf"{_FLAT_CONTAINER}|{_STRING}|[-+.\w]++|{_INNER_BRACKET}"
_INNER_TOKEN = rf"\G(?:\A\s*[\[{{])?+([\s,:]*+(?:{_TOKEN}))"
_SEPARATORS = " \t\r\n,:"


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one complete JSON value in UTF-8; never null.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel.
    The sentinel is the second element only if the text is one complete value with nothing after it.

    A text that fails may just exceed the parser's limits. As a fallback, the parser skips over its
    structure, which has no limit, once in an array and once in an object. Only a single value is
    valid in both positions.
    """
    sentinel = F.xxhash64(text).cast("string")
    array_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    fully_parsed = (
        F.get(F.from_json(array_json, "array<string>", STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    object_json = F.format_string(
        '{"a":[%1$s],"b":%1$s,"seal":"%2$s"}', blank_strings(text), sentinel
    )
    fully_skipped = (
        F.from_json(object_json, "seal string", UNLIMITED_JSON_OPTIONS)["seal"]
        == sentinel
    )
    return F.coalesce(
        F.is_valid_utf8(text) & (fully_parsed | fully_skipped), F.lit(False)
    )


def json_kind(text: Column) -> Column:
    """Return ``array``, ``object`` or ``scalar`` for one complete JSON value, else ``invalid``."""
    return (
        F.when(~is_json(text), "invalid")
        .when(text.rlike(r"\A\s*\["), "array")
        .when(starts_like_object(text), "object")
        .otherwise("scalar")
    )


def starts_like_object(text: Column) -> Column:
    """Return whether ``text`` starts with an opening brace, ignoring leading whitespace."""
    return text.rlike(r"\A\s*\{")


def has_elements(valid_json: Column) -> Column:
    """Return whether a valid JSON text is a non-empty array."""
    return valid_json.rlike(r"\A\s*\[\s*+[^\]]")


def blank_strings(text: Column) -> Column:
    """Empty every key and string value in ``text``, preserving its structure and syntax errors."""
    return F.regexp_replace(text, _VALID_START_OF_STRING, '"$1')


def items(valid_container: Column) -> Column:
    """Return the raw text of a valid array's elements, or an object's alternating keys and values.

    Every token except a single closing bracket opens a value, and every token except a single
    opening bracket closes one. An item ends where the n-th close precedes the next open.
    """

    def group_tokens(tokens: Column) -> Column:
        def find_indices(predicate: Callable[[Column], Column]) -> Column:
            return F.array_compact(
                F.transform(tokens, lambda token, pos: F.when(predicate(token), pos))
            )

        def extract_items(boundaries: Column) -> Column:
            opens = boundaries["opens"]
            closes = boundaries["closes"]
            starts = F.filter(
                opens, lambda pos, n: (n == 0) | (F.get(closes, n - 1) < pos)
            )
            ends = F.filter(
                closes, lambda pos, n: F.coalesce(F.get(opens, n + 1), pos + 1) > pos
            )
            return F.zip_with(starts, ends, concat_tokens)

        def concat_tokens(start: Column, end: Column) -> Column:
            parts = F.transform(F.sequence(start, end), lambda pos: tokens[pos])
            return F.ltrim(F.concat_ws("", parts), F.lit(_SEPARATORS))

        opens = find_indices(
            lambda token: ~F.ltrim(token, F.lit(_SEPARATORS)).isin("]", "}")
        )
        closes = find_indices(
            lambda token: ~(token.endswith("[") | token.endswith("{"))
        )
        return let(
            F.struct(opens.alias("opens"), closes.alias("closes")), extract_items
        )

    return let(
        F.regexp_extract_all(valid_container, F.lit(_INNER_TOKEN), 1), group_tokens
    )


def member_names(members: Column) -> Column:
    """Return the decoded keys from an object's `items`."""
    quoted_keys = F.concat_ws(",", F.filter(members, lambda _, pos: pos % 2 == 0))
    return F.from_json(
        F.concat(F.lit("["), quoted_keys, F.lit("]")),
        "array<string>",
        UNLIMITED_JSON_OPTIONS,
    )
