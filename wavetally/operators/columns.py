"""Column selection and alignment for tables whose schema is known only at runtime."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructField, StructType

from wavetally.functions.text import name_matches
from wavetally.functions.values import are_types_comparable, named, nan_to_null
from wavetally.vocabulary import SOURCE_HEADER


@dataclass(frozen=True)
class IgnoreRules:
    """Case-insensitive rules that exclude columns from a comparison by full name or substring."""

    names: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()

    def ignores(self, name: str) -> bool:
        """Return whether the column `name` is ignored."""
        return not re.fullmatch(self.kept_pattern, name.upper(), re.DOTALL)

    def ignores_header(self, header: Column) -> Column:
        """Apply the `ignores` check to names stored in a column, such as workbook headers."""
        return name_matches(header, self.names, self.contains)

    @property
    def kept_pattern(self) -> str:
        """A regular expression matching the uppercased names that are not ignored."""
        name_lookaheads = (rf"(?!{re.escape(name.upper())}\Z)" for name in self.names)
        substring_lookaheads = (
            f"(?!.*{re.escape(substr.upper())})" for substr in self.contains
        )
        return "".join([*name_lookaheads, *substring_lookaheads, ".*"])

    def plus(self, *names: str) -> "IgnoreRules":
        """Return a copy of these rules that also ignores the given column names."""
        return IgnoreRules((*self.names, *names), self.contains)


# Metadata that changes with every load: row number, report time, severity and a payer's additional
# service columns. Tables spell severity without accents and add the load time and report day.
SHEET_METADATA_RULES = IgnoreRules(
    ("REPORT_ID", "REPORT_DATE", "ZÁVAŽNOST"), contains=("DALSICH",)
)
TABLE_METADATA_RULES = SHEET_METADATA_RULES.plus("ZAVAZNOST", "LOADED_AT", "REPORT_DAY")


def find_field(schema: StructType, name: str) -> StructField | None:
    """Return the field matching `name` case-insensitively, as Spark resolves it, or None."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return all column names except `names`, in schema order."""
    excluded = {name.lower() for name in names}
    return [name for name in rows.columns if name.lower() not in excluded]


def drop_ignored(
    rows: DataFrame, rules: IgnoreRules = TABLE_METADATA_RULES
) -> DataFrame:
    """Drop the columns that match the ignore rules."""
    return rows.drop(*filter(rules.ignores, rows.columns))


def blank_nans(rows: DataFrame) -> DataFrame:
    """Replace every NaN with null."""
    return rows.select(
        *(
            nan_to_null(named(field.name), field.dataType).alias(field.name)
            for field in rows.schema
        )
    )


def tag_source(rows: DataFrame, label: str, column: str = SOURCE_HEADER) -> DataFrame:
    """Append a column that labels each row with its source."""
    return rows.withColumn(column, lit(label))


def select_or_null(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns, filling missing ones with string-typed nulls."""
    null_col = lit(None).cast("string")
    return rows.select(
        *(
            (named(name) if find_field(rows.schema, name) else null_col).alias(name)
            for name in names
        )
    )


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two tables by column name, filling missing columns with nulls.

    Columns with incompatible types are cast to string to preserve the values from both sides.
    """
    string_casts = {
        field.name: named(field.name).cast("string")
        for field in left.schema
        if (right_field := find_field(right.schema, field.name))
        and not are_types_comparable(field.dataType, right_field.dataType)
    }
    return left.withColumns(string_casts).unionByName(
        right.withColumns(string_casts), allowMissingColumns=True
    )


def explode_records(
    rows: DataFrame, id_cols: Iterable[Column | str], records: Iterable[Column]
) -> DataFrame:
    """Explode `records` into one row per non-null struct, with `id_cols` followed by its fields.

    The structs must share a schema. This emits several finding types in a single pass over
    `rows`, whereas a union of filters would recompute the input for each type.
    """
    return (
        rows.withColumn("_record", explode(array(*records)))
        .filter(col("_record").isNotNull())
        .select(*id_cols, "_record.*")
    )
