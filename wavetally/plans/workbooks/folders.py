"""Compare the workbook pair in every folder of an archive in a single run.

Schemas vary by folder and a column may mix cell types, so rows are compared as arrays of cells
rather than as typed columns. Rows are first matched using only their key and digest, and only those
with a finding are shuffled in full. Work is partitioned by key, so one folder can span many tasks.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from wavetally.functions.values import any_of, filled
from wavetally.operators.columns import (
    SHEET_METADATA_RULES,
    TABLE_METADATA_RULES,
    IgnoreRules,
)
from wavetally.operators.grouping import top_n_per_group
from wavetally.operators.joins import join_lookup
from wavetally.plans.workbooks import PAYER_HEADER
from wavetally.plans.workbooks.archive import folder_inventory
from wavetally.sources import xlsx
from wavetally.sources.reports import mark_complete, run_name
from wavetally.sources.sheet_xml import row_of_cells, row_of_texts, sheet_cell
from wavetally.sources.trees import list_tree
from wavetally.sources.workbook_sink import write_rendered_rows
from wavetally.sources.workbooks import (
    FILE_KEY,
    cell_text,
    get_cell_by_header,
    cell_value,
    decode_sheets,
    is_data_row,
)
from wavetally.vocabulary import (
    AMBIGUOUS_SHEET,
    CHANGES_SHEET,
    COLUMN_HEADER,
    ONE_SIDED_SHEET,
    REFERENCE_COLUMNS,
    SOURCE_HEADER,
)
from wavetally.workspace import materialize

REPORTS_FOLDER = "reports"
FAULTS_TABLE = "faulty_folders"

_ROW_KEY = ["folder", "key"]


@dataclass(frozen=True)
class ComparisonConfig:
    """Join key headers and ignored columns for a workbook comparison.

    A `strict` comparison requires exact header matches, integer keys, and no duplicates of a key
    present in both workbooks. Otherwise headers are case-insensitive and duplicate keys are
    reported on a separate sheet.
    """

    keys: Sequence[str] = (PAYER_HEADER,)
    ignore: IgnoreRules = SHEET_METADATA_RULES
    strict: bool = True

    def name(self, header: Column) -> Column:
        """Normalize a header for matching."""
        return header if self.strict else upper(header)

    def names(self, headers: Column) -> Column:
        """Normalize an array of headers for matching."""
        return headers if self.strict else transform(headers, self.name)

    def cell(self, header: Column | str, cells_col: str = "cells") -> Column:
        """Return the row's first cell with a matching header."""
        cells = col(cells_col)
        return get_cell_by_header(
            cells, self.name(lit(header)), self.names(cells["header"])
        )

    @property
    def shown(self) -> list[str]:
        """The key and reference headers that precede each changed cell in the report."""
        keys = [key.upper() for key in self.keys]
        return [
            *self.keys,
            *(name for name in map(str.upper, REFERENCE_COLUMNS) if name not in keys),
        ]


def compare_folder_tree(
    spark: SparkSession,
    root: str,
    out_dir: str,
    run_at: datetime | None = None,
    skip: str | None = None,
) -> str:
    """Compare the workbooks in `root` and in each of its subfolders, and save the reports.

    All files are included unless the file name or a parent folder name matches the `skip` pattern.
    """
    return FolderComparison(list_tree(spark, root, skip)).save(out_dir, run_at)


def compare_workbook_pair(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    out_dir: str,
    keys: Sequence[str] = (PAYER_HEADER,),
    ignore_rules: IgnoreRules = TABLE_METADATA_RULES,
    run_at: datetime | None = None,
) -> str:
    """Compare two workbooks at arbitrary paths and save the report.

    Headers are case-insensitive. Raises ValueError if either workbook is unreadable.
    """
    old_name, new_name = map(posixpath.basename, (old_path, new_path))
    if old_name == new_name:
        old_name, new_name = f"old_{old_name}", f"new_{new_name}"
    old_df, new_df = (
        list_tree(spark, path).withColumn("file_name", lit(name))
        for path, name in ((old_path, old_name), (new_path, new_name))
    )
    comparison = FolderComparison(
        old_df.union(new_df),
        ComparisonConfig(keys, ignore_rules, strict=False),
        old_name,
    )
    if error := comparison.faults().first():
        raise ValueError(
            f"{old_name} and {new_name} cannot be compared: {error['kind']}"
        )
    return comparison.save(out_dir, run_at)


class FolderComparison:
    """Key-based comparison of the Detail sheets in each folder's two workbooks.

    A folder is invalid if it does not have exactly two workbooks ('file_count'), if either lacks a
    Detail sheet with usable keys ('unreadable'), or if a strict comparison finds duplicates of a
    key present in both ('ambiguous'). Invalid folders are reported without blocking the others.

    The workbook whose name sorts first is treated as the old one, unless `old_file` is given.
    """

    def __init__(
        self,
        files: DataFrame,
        config: ComparisonConfig = ComparisonConfig(),
        old_file: str | None = None,
    ):
        self._pairing = config
        self._folders = materialize(
            folder_inventory(files).select("folder", "old_file"), "folders"
        )
        is_old = col("file_name") == (old_file or col("old_file"))
        paired_df = join_lookup(
            files, self._folders.filter(filled("old_file")), ["folder"]
        )
        flagged_df = paired_df.withColumn("is_old", is_old)
        decoded_df = decode_sheets(
            flagged_df, headers=config.ignore.kept_pattern, carry=["is_old"]
        )
        self._rows = materialize(_with_row_key(decoded_df, config), "sheet-rows")
        self._keys = materialize(_classify_keys(self._rows), "sheet-keys")

    def faults(self) -> DataFrame:
        """Return each invalid `folder` with its error type in `kind`."""
        count_errors_df = self._folders.filter(~filled("old_file")).select(
            "folder", lit("file_count")
        )
        return self._faulty_pairs().union(count_errors_df)

    def findings(self) -> DataFrame:
        """Return folder errors, 'new' and 'missing' rows and 'changed' cells (values as text)."""
        payer_id = cell_value(self._pairing.cell(PAYER_HEADER), LongType()).alias(
            "platce_id"
        )
        changed_df = self._changed_cells.select(
            "folder",
            "kind",
            payer_id,
            col("old.header").alias("sloupec"),
            cell_text(col("old")).alias("old_value"),
            cell_text(col("new")).alias("new_value"),
        )
        unmatched_df = self._rows_of("missing", "new").select(
            "folder", "kind", payer_id
        )
        diff_df = changed_df.unionByName(unmatched_df, allowMissingColumns=True)
        return diff_df.unionByName(self.faults(), allowMissingColumns=True)

    def save(self, out_dir: str, run_at: datetime | None = None) -> str:
        """Write one report workbook per compared folder, plus a table of invalid folders.

        The output mirrors the archive's directory structure. Each report uses its folder's headers
        and preserves cell types. Returns the run directory.
        """
        spark = self._rows.sparkSession
        run_id = run_name(spark, out_dir, "folder_comparison", run_at)
        run_dir = f"{out_dir}/{run_id}"
        sheets = [ONE_SIDED_SHEET, CHANGES_SHEET]
        if not self._pairing.strict:
            sheets.append(AMBIGUOUS_SHEET)
        layouts_df = self._layouts()
        headers = array(*(row_of_texts(col(sheet)) for sheet in sheets))
        write_rendered_rows(
            books=layouts_df.select("folder", headers.alias("headers")),
            saved=[materialize(self._report_rows(layouts_df), "report-rows")],
            sheets=sheets,
            path=f"{run_dir}/{REPORTS_FOLDER}",
            stem=run_id,
        )
        self.faults().write.parquet(f"{run_dir}/{FAULTS_TABLE}")
        mark_complete(spark, run_dir)
        return run_dir

    def _faulty_pairs(self) -> DataFrame:
        error_kinds = (
            ("unreadable", "ambiguous") if self._pairing.strict else ("unreadable",)
        )
        invalid_keys_df = self._keys.filter(col("kind").isin(*error_kinds))
        return invalid_keys_df.groupBy("folder").agg(F.max("kind").alias("kind"))

    @cached_property
    def _reported(self) -> DataFrame:
        """Header rows and rows with a finding, from valid folders only."""
        valid_keys_df = self._keys.join(self._faulty_pairs(), "folder", "anti")
        return materialize(
            join_lookup(self._rows, valid_keys_df, _ROW_KEY), "reported-rows"
        )

    def _rows_of(self, *kinds: str) -> DataFrame:
        return self._reported.filter(col("kind").isin(*kinds))

    @cached_property
    def _changed_cells(self) -> DataFrame:
        config = self._pairing
        rows_df = self._rows_of("changed")
        new_df = rows_df.filter("NOT is_old").select(
            *_ROW_KEY, col("cells").alias("new_cells")
        )
        old, new = col("old"), col("new")
        old_headers = config.names(col("cells.header"))
        first_position = array_position(old_headers, config.name(old["header"]))
        is_same_value = old["value"].eqNullSafe(new["value"]) | (
            cell_text(old) == cell_text(new)
        )
        changed_df = (
            rows_df.filter("is_old")
            .join(new_df, _ROW_KEY)
            .select("*", posexplode("cells").alias("index", "old"))
            .withColumn("new", config.cell(old["header"], "new_cells"))
            .filter(~(old["kind"].eqNullSafe(new["kind"]) & is_same_value))
            .filter(first_position == col("index") + 1)
        )
        context_cells = array(*map(config.cell, config.shown)).alias("cells")
        result_df = changed_df.select(
            *FILE_KEY, "row_no", "kind", context_cells, "index", "old", "new"
        )
        return materialize(result_df, "changed-cells")

    def _layouts(self) -> DataFrame:
        """Return the report sheet headers for each compared folder, as spelled in the source."""
        config = self._pairing
        header_row = struct("file_name", "cells")
        header_pairs_df = (
            self._rows_of("headers")
            .groupBy("folder")
            .agg(
                max_by(header_row, "is_old").alias("old"),
                min_by(header_row, "is_old").alias("new"),
            )
        )

        def resolve_headers(headers: Sequence[str]) -> Column:
            source_headers = (
                config.cell(header, "old.cells")["header"] for header in headers
            )
            return array(*map(coalesce, source_headers, map(lit, headers)))

        all_headers = concat(
            resolve_headers(config.keys),
            "old.cells.header",
            lit([SOURCE_HEADER]),
            "new.cells.header",
        )
        normalized = config.names(all_headers)
        distinct_headers = F.filter(
            all_headers,
            lambda _, i: array_position(normalized, get(normalized, i)) == i + 1,
        )
        diff_headers = array(lit(COLUMN_HEADER), "old.file_name", "new.file_name")
        return header_pairs_df.select(
            "folder",
            distinct_headers.alias(ONE_SIDED_SHEET),
            concat(resolve_headers(config.shown), diff_headers).alias(CHANGES_SHEET),
            resolve_headers(config.keys).alias(AMBIGUOUS_SHEET),
        )

    def _report_rows(self, layouts_df: DataFrame) -> DataFrame:
        config = self._pairing

        def get_report_cell(header: Column | str) -> Column:
            file_name_cell = sheet_cell(xlsx.TEXT, col("file_name"))
            data_cell = _without_header(config.cell(header))
            return when(lit(header) == SOURCE_HEADER, file_name_cell).otherwise(
                data_cell
            )

        def build_sheet_rows(
            df: DataFrame, sheet: str, cells: Column, index: Column
        ) -> DataFrame:
            selected_df = df.select(*FILE_KEY, "row_no", index, lit(sheet), cells)
            return selected_df.toDF(*FILE_KEY, "row_no", "index", "sheet", "cells")

        diff_cells = array(
            *map(get_report_cell, config.shown),
            sheet_cell(xlsx.TEXT, col("old.header")),
            _without_header(col("old")),
            _without_header(col("new")),
        )
        unmatched_df = join_lookup(
            self._rows_of("missing", "new"), layouts_df, ["folder"]
        )
        sheet_dfs = [
            build_sheet_rows(
                unmatched_df,
                ONE_SIDED_SHEET,
                transform(ONE_SIDED_SHEET, get_report_cell),
                lit(0),
            ),
            build_sheet_rows(
                self._changed_cells, CHANGES_SHEET, diff_cells, col("index")
            ),
        ]
        if not config.strict:
            old_df = self._rows_of("ambiguous").filter("is_old")
            first_rows_df = top_n_per_group(old_df, _ROW_KEY, [col("row_no")], size=1)
            key_cells = array(*map(get_report_cell, config.keys))
            sheet_dfs.append(
                build_sheet_rows(first_rows_df, AMBIGUOUS_SHEET, key_cells, lit(0))
            )
        source_order = "folder", "sheet", "file_name", "row_no", "index"
        report_df = reduce(DataFrame.union, sheet_dfs).orderBy(*source_order)
        return report_df.select(
            "folder", "sheet", row_of_cells(col("cells")).alias("xml")
        )


def _without_header(cell: Column) -> Column:
    return sheet_cell(cell["kind"], cell["value"])


def _with_row_key(decoded_df: DataFrame, config: ComparisonConfig) -> DataFrame:
    """Add a `key` array with one string per key cell (null if blank), empty for header rows."""
    key_cells = [config.cell(header) for header in config.keys]
    is_unreadable = any_of(cell.isNull() for cell in key_cells)
    if config.strict:
        is_unreadable |= any_of(
            cell["kind"].isNotNull() & cell_value(cell, LongType()).isNull()
            for cell in key_cells
        )
    key = array(*(concat(cell["kind"], lit(" "), cell["value"]) for cell in key_cells))
    return decoded_df.select(
        *FILE_KEY,
        "row_no",
        "is_old",
        when(is_data_row(), key).otherwise(array()).alias("key"),
        is_unreadable.alias("unreadable"),
        xxhash64("cells").alias("digest"),
        "cells",
    )


def _classify_keys(rows_df: DataFrame) -> DataFrame:
    """Return each key with a finding and its `kind`. Blank keys match but are never diffed."""
    old_count = count_if("is_old")
    new_count = count_if(~col("is_old"))
    kind = (
        when(bool_or("unreadable"), "unreadable")
        .when(size("key") == 0, "headers")
        .when(new_count == 0, "missing")
        .when(old_count == 0, "new")
        .when(exists("key", lambda cell: cell.isNull()), None)
        .when(old_count + new_count > 2, "ambiguous")
        .when(F.min("digest") != F.max("digest"), "changed")
    )
    return rows_df.groupBy(*_ROW_KEY).agg(kind.alias("kind")).filter(filled("kind"))
