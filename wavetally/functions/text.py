"""String expressions for ID lists, names, query text and Python tuple literals."""

import sys
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    typeof,
    upper,
    when,
)

from wavetally.functions.values import any_of

# Any ID matching this pattern fits in a bigint.
ID_PATTERN = "[0-9]{1,18}"

_WHITESPACE_PATTERN = r"[\s\x1c-\x1f\x85\p{Z}]"

# Characters written as short escape sequences in tuple literals.
_SHORT_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def split_id_list(text: Column) -> Column:
    """Split on commas into stripped, non-blank items, preserving order and duplicates."""
    items = split(coalesce(text, lit("")), ",")
    return array_remove(transform(items, strip_white_space), "")


def is_id(text: Column) -> Column:
    """Check whether the entire string is a well-formed numeric payer or wave ID."""
    return text.rlike(rf"\A{ID_PATTERN}\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def clean_reference(reference: Column) -> Column:
    """Trim and uppercase a customer or account reference, returning null if blank."""
    return upper(null_if_empty(trim(reference)))


def clean_text(text: Column) -> Column:
    """Trim and lowercase a name or state, returning null if blank."""
    return lower(null_if_empty(trim(text)))


def flatten_text(text: Column) -> Column:
    """Flatten query text, replacing each newline and each four-space indent with one space."""
    single_line = translate(strip_white_space(text), "\n", " ")
    return replace(single_line, lit(" " * 4), lit(" "))


def name_matches(
    name: Column,
    names: Iterable[str] = (),
    contains: Iterable[str] = (),
    suffixes: Iterable[str] = (),
) -> Column:
    """Check whether a name matches any given exact name, substring or suffix, ignoring case."""
    return any_of(
        [
            *(upper(name) == exact_name.upper() for exact_name in names),
            *(upper(name).contains(substring.upper()) for substring in contains),
            *(lower(name).endswith(suffix.lower()) for suffix in suffixes),
        ]
    )


def tuple_text(*values: Column) -> Column:
    """Format integers, strings and nulls as a Python tuple literal, such as (7, 'Etapa', None)."""
    items = concat_ws(", ", *(_format_tuple_item(value) for value in values))
    return concat(lit("("), items, lit(",)" if len(values) == 1 else ")"))


def _format_tuple_item(value: Column) -> Column:
    text = value.cast("string")
    return (
        when(value.isNull(), "None")
        .when(typeof(value) == "string", _quote_string(text))
        .otherwise(text)
    )


def _quote_string(text: Column) -> Column:
    quote = when(text.contains("'") & ~text.contains('"'), '"').otherwise("'")
    # Each token is a run of characters that never need escaping, or any other single character.
    tokens = regexp_extract_all(text, lit(r"""(?s)[[^\p{C}\p{Z}\\'"] ]+|."""), 0)
    escaped = transform(tokens, lambda token: _escape_char(token, quote))
    return concat(quote, array_join(escaped, ""), quote)


def _escape_char(token: Column, quote: Column) -> Column:
    escaped = when(token == quote, concat(lit("\\"), token))
    for character, escape in _SHORT_ESCAPES.items():
        escaped = escaped.when(token == character, escape)
    code_point = F.ascii(token)
    return (
        escaped.when(~token.rlike(_build_unprintable_pattern()), token)
        .when(code_point <= 0xFF, format_string("\\x%02x", code_point))
        .when(code_point <= 0xFFFF, format_string("\\u%04x", code_point))
        .otherwise(format_string("\\U%08x", code_point))
    )


@cache
def _build_unprintable_pattern() -> str:
    """Build the regex from Python's Unicode tables, since the JVM's cover fewer characters."""
    ranges = []
    for is_printable, group in groupby(
        range(sys.maxunicode + 1), lambda code: chr(code).isprintable()
    ):
        if not is_printable:
            code_points = list(group)
            ranges.append(rf"\x{{{code_points[0]:x}}}-\x{{{code_points[-1]:x}}}")
    return rf"\A(?=[\p{{C}}\p{{Z}}])[{''.join(ranges)}]"
