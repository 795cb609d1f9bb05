"""Comparison and formatting of cell values whose data types may differ between exports."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    isnan,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    substring_index,
    when,
)
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_FLOAT_TYPES = (FloatType, DoubleType)
_TYPE_FAMILIES = (
    (NumericType,),
    (StringType, CharType, VarcharType),
    (DateType, TimestampType, TimestampNTZType),
)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def filled(*names: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return all_of(named(name).isNotNull() for name in names)


def are_types_comparable(left: DataType, right: DataType) -> bool:
    """Check whether values of two types can be equal: 1 can equal 1.0, but not the string '1'."""
    return left.simpleString() == right.simpleString() or any(
        isinstance(left, family) and isinstance(right, family)
        for family in _TYPE_FAMILIES
    )


def nan_to_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null, since spreadsheet tools write NaN for missing numbers."""
    return when(~isnan(value), value) if isinstance(data_type, _FLOAT_TYPES) else value


def values_differ(
    old: Column, new: Column, old_type: DataType, new_type: DataType
) -> Column:
    """Check whether two values differ, using a null-safe comparison that treats NaN as null."""
    old = nan_to_null(old, old_type)
    new = nan_to_null(new, new_type)
    if are_types_comparable(old_type, new_type):
        return ~old.eqNullSafe(new)
    return old.isNotNull() | new.isNotNull()


def format_as_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a report string. Floats always use decimal notation, such as 100.0."""
    text = nan_to_null(value, data_type).cast("string")
    if not isinstance(data_type, _FLOAT_TYPES):
        return text
    return when(text.contains("E"), _expand_scientific_notation(text)).otherwise(text)


def _expand_scientific_notation(text: Column) -> Column:
    digits = regexp_replace(text, r"\A-|\.|0*E.*", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    padded = concat(digits, repeat(lit("0"), exponent + 2 - length(digits)))
    positive_exp_text = overlay(padded, lit("."), exponent + 2, 0)
    negative_exp_text = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    sign = regexp_extract(text, r"\A-?", 0)
    return concat(
        sign, when(exponent < 0, negative_exp_text).otherwise(positive_exp_text)
    )
