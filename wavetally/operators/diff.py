"""Key-based comparison of two tables that tolerates schema drift.

The tables are unioned and aggregated by key instead of joined. Duplicate keys are therefore counted
without join fan-out, and are partially aggregated before the shuffle however many rows they have.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, greatest, least, lit, struct, when
from pyspark.sql.types import DataType, StringType

from wavetally.functions.values import (
    any_of,
    format_as_text,
    are_types_comparable,
    filled,
    named,
    values_differ,
)
from wavetally.operators.columns import (
    TABLE_METADATA_RULES,
    IgnoreRules,
    blank_nans,
    find_field,
    columns_except,
    tag_source,
    explode_records,
    union_by_name,
)
from wavetally.operators.joins import join_lookup, only_in
from wavetally.vocabulary import REFERENCE_COLUMNS
from wavetally.workspace import materialize

_CELL_SCHEMA = "struct<sloupec: string, old_value: string, new_value: string>"


@dataclass(frozen=True)
class CellPair:
    """The old and new values of one column in an aligned table, with their data types."""

    name: str
    old: Column
    new: Column
    old_type: DataType
    new_type: DataType

    @cached_property
    def differs(self) -> Column:
        """Whether the two values differ."""
        return values_differ(self.old, self.new, self.old_type, self.new_type)

    @property
    def record(self) -> Column:
        """A struct of the column name and both values as strings, as shown in change reports."""
        return struct(
            lit(self.name).alias("sloupec"),
            format_as_text(self.old, self.old_type).alias("old_value"),
            format_as_text(self.new, self.new_type).alias("new_value"),
        )


@dataclass(frozen=True)
class TableDiff:
    """The result of a comparison: unmatched rows, changed cells and shared keys with duplicates."""

    one_sided: DataFrame
    changes: DataFrame
    ambiguous: DataFrame


def prepare_for_diff(
    df: DataFrame, keys: Sequence[str], ignore: IgnoreRules = TABLE_METADATA_RULES
) -> DataFrame:
    """Select the keys followed by the other non-ignored columns, replacing NaN with null."""
    value_cols = [name for name in columns_except(df, keys) if not ignore.ignores(name)]
    return blank_nans(df.select(*map(named, [*keys, *value_cols])))


def align_on_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    ignore: IgnoreRules = TABLE_METADATA_RULES,
) -> DataFrame:
    """Return one row per non-null key in both tables, with `old_row` and `new_row` structs.

    `ambiguous` flags keys that are duplicated on either side, whose rows cannot be paired.
    """
    return _select_aligned(
        _aggregate_by_key(*_prepare_both_sides(old, new, keys, ignore), keys), keys
    )


def align_unique_keys(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    ignore: IgnoreRules = TABLE_METADATA_RULES,
) -> DataFrame:
    """Return the aligned rows for keys that occur exactly once on each side."""
    return (
        align_on_key(old, new, keys, ignore).filter(~col("ambiguous")).drop("ambiguous")
    )


def cell_pairs(
    aligned: DataFrame, names: Iterable[str] | None = None
) -> list[CellPair]:
    """Build a `CellPair` for each column in `names`, defaulting to all fields of `old_row`.

    A column missing from one side is treated as null on that side.
    """
    if names is None:
        names = aligned.schema["old_row"].dataType.names
    pairs = []
    for name in names:
        old, old_type = _field_or_null(aligned, "old_row", name)
        new, new_type = _field_or_null(aligned, "new_row", name)
        pairs.append(CellPair(name, old, new, old_type, new_type))
    return pairs


def unpivot_pairs(aligned: DataFrame, id_cols: Iterable[Column | str]) -> DataFrame:
    """Unpivot to one row per key and column: `id_cols`, `sloupec`, `old_value` and `new_value`."""
    return explode_records(
        aligned, id_cols, [pair.record for pair in cell_pairs(aligned)]
    )


def changed_cells(aligned: DataFrame, id_cols: Iterable[Column | str]) -> DataFrame:
    """Unpivot like `unpivot_pairs`, but format and return only the cells that differ."""
    records = [when(pair.differs, pair.record) for pair in cell_pairs(aligned)]
    return explode_records(aligned, id_cols, records or [lit(None).cast(_CELL_SCHEMA)])


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    labels: tuple[str, str] = ("old", "new"),
    ignore: IgnoreRules = TABLE_METADATA_RULES,
) -> DataFrame:
    """Return the rows whose key exists in only one table, with that table's label in `Zdroj`."""
    old, new = _prepare_both_sides(old, new, keys, ignore)
    return union_by_name(
        tag_source(only_in(old, new, keys), labels[0]),
        tag_source(only_in(new, old, keys), labels[1]),
    )


def diff_cells(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    context: Sequence[str] = REFERENCE_COLUMNS,
    ignore: IgnoreRules = TABLE_METADATA_RULES,
) -> DataFrame:
    """Return one row per changed cell, with the key and the old row's `context` columns.

    Duplicate keys are excluded; `diff_tables` reports them.
    """
    return _changed_cells_with_context(
        align_unique_keys(old, new, keys, ignore), keys, context
    )


def diff_tables(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    labels: tuple[str, str] = ("old", "new"),
    context: Sequence[str] = REFERENCE_COLUMNS,
    ignore: IgnoreRules = TABLE_METADATA_RULES,
) -> TableDiff:
    """Compute the results of `diff_rows` and `diff_cells`, plus ambiguous keys, in one shuffle.

    Only unmatched, duplicate or changed keys are materialized. The inputs are rescanned only for
    the rare unmatched keys that have multiple rows.
    """
    old, new = _prepare_both_sides(old, new, keys, ignore)
    by_key = _aggregate_by_key(old, new, keys)
    is_unmatched = least("old_rows", "new_rows") == 0
    is_changed = any_of(pair.differs for pair in cell_pairs(by_key))
    findings = materialize(
        by_key.filter(is_unmatched | _is_duplicate_key() | is_changed), "findings"
    )
    duplicate_keys = materialize(
        findings.filter(is_unmatched & _is_duplicate_key()), "repeated-keys"
    )

    def get_unmatched_rows(df: DataFrame, side: str, label: str) -> DataFrame:
        unique_keys = findings.filter(is_unmatched & (col(f"{side}_rows") == 1))
        unique_rows = unique_keys.select(*map(named, keys), f"{side}_row.*")
        duplicate_rows = join_lookup(df, duplicate_keys, keys, "semi", nulls_match=True)
        return tag_source(
            duplicate_rows.union(unique_rows.select(*map(named, df.columns))), label
        )

    aligned = _select_aligned(findings, keys)
    return TableDiff(
        one_sided=union_by_name(
            *map(get_unmatched_rows, (old, new), ("old", "new"), labels)
        ),
        changes=_changed_cells_with_context(
            aligned.filter("NOT ambiguous"), keys, context
        ),
        ambiguous=aligned.filter("ambiguous").select(*map(named, keys)),
    )


def _prepare_both_sides(
    old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: IgnoreRules
) -> tuple[DataFrame, DataFrame]:
    _check_keys(old, new, keys)
    return prepare_for_diff(old, keys, ignore), prepare_for_diff(new, keys, ignore)


def _check_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> None:
    if not keys:
        raise ValueError("a comparison needs at least one key column")
    for key in keys:
        old_field = find_field(old.schema, key)
        new_field = find_field(new.schema, key)
        if old_field is None or new_field is None:
            side = "old" if old_field is None else "new"
            raise ValueError(f"the {side} table has no key column {key!r}")
        if not are_types_comparable(old_field.dataType, new_field.dataType):
            raise ValueError(
                f"key column {key!r} is {old_field.dataType.simpleString()} in the old table "
                f"but {new_field.dataType.simpleString()} in the new one"
            )


def _aggregate_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count and an arbitrary row from each side for every key in either table."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        # A struct needs at least one field, even if the table has only key columns.
        value_cols = list(map(named, columns_except(df, keys))) or [
            lit(None).cast("string")
        ]
        return df.select(*map(named, keys), struct(*value_cols).alias(name))

    combined = pack_values(old, "old_row").unionByName(
        pack_values(new, "new_row"), allowMissingColumns=True
    )
    return combined.groupBy(*map(named, keys)).agg(
        count("old_row").alias("old_rows"),
        count("new_row").alias("new_rows"),
        first("old_row", ignorenulls=True).alias("old_row"),
        first("new_row", ignorenulls=True).alias("new_row"),
    )


def _is_duplicate_key() -> Column:
    return greatest("old_rows", "new_rows") > 1


def _select_aligned(by_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    matched = by_key.filter(filled(*keys) & (least("old_rows", "new_rows") > 0))
    return matched.select(
        *map(named, keys), "old_row", "new_row", _is_duplicate_key().alias("ambiguous")
    )


def _changed_cells_with_context(
    aligned: DataFrame, keys: Sequence[str], context: Sequence[str]
) -> DataFrame:
    key_names = {key.lower() for key in keys}
    context_pairs = cell_pairs(
        aligned, [name for name in context if name.lower() not in key_names]
    )
    return changed_cells(
        aligned,
        [*map(named, keys), *(pair.old.alias(pair.name) for pair in context_pairs)],
    )


def _field_or_null(aligned: DataFrame, side: str, name: str) -> tuple[Column, DataType]:
    field = find_field(aligned.schema[side].dataType, name)
    if field is None:
        return lit(None).cast("string"), StringType()
    return col(side)[field.name], field.dataType
