"""Read archives of spreadsheet exports as DataFrames.

An archive is a DataFrame of files: `folder`, `file_name`, `modified_at`, and either `file_bytes`
or the `file_path` returned by `list_tree`. Executors decode the files in parallel; Spark
expressions then resolve headers and convert types and dates.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from io import BytesIO
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    assert_true,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    lit,
    octet_length,
    transform,
    upper,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wavetally.functions.text import name_matches
from wavetally.session import task_count
from wavetally.sources import xlsx
from wavetally.sources.trees import open_file
from wavetally.vocabulary import DETAIL_SHEET
from wavetally.workspace import materialize

WORKBOOK_EXTENSIONS = (".xls", ".xlsx")
FILE_KEY = ("folder", "file_name")
MAX_HELD_BYTES = 64 << 20

_SHEET_ROW_SCHEMA = (
    "struct<row_no: bigint, problem: string, "
    "cells: array<struct<header: string, kind: string, value: string>>>"
)
_ARROW_CELL = pa.struct(
    {"header": pa.string(), "kind": pa.string(), "value": pa.string()}
)
_ARROW_SHEET_ROW = pa.struct(
    {"row_no": pa.int64(), "problem": pa.string(), "cells": pa.list_(_ARROW_CELL)}
)
_ROWS_PER_BATCH = 10_000

# Excel serial dates for 0001-01-01 and the last second of 9999-12-31.
_SERIAL_DATE_RANGE = (-693_593, 2_958_465.99999)


def is_workbook() -> Column:
    """Check whether a file has a workbook extension, regardless of its content."""
    return name_matches(col("file_name"), suffixes=WORKBOOK_EXTENSIONS)


def file_size(files: DataFrame) -> Column:
    """Return the file size in bytes, using the listing's `file_size` column if present."""
    has_size = "file_size" in files.columns
    return (col("file_size") if has_size else octet_length("file_bytes")).cast("bigint")


def list_workbooks(files: DataFrame, expect: int | None = None) -> DataFrame:
    """List workbook names, modification times and sizes. The count must match `expect` if given."""
    workbooks = files.filter(is_workbook()).select(
        *FILE_KEY, "modified_at", file_size(files).alias("file_size")
    )
    if expect is not None and (actual_count := workbooks.count()) != expect:
        raise ValueError(f"expected {expect} workbooks but found {actual_count}")
    return workbooks


def decode_sheets(
    files: DataFrame,
    sheets: Sequence[str] = (DETAIL_SHEET,),
    headers: str = ".*",
    carry: Sequence[str] = (),
    empty_text: bool = False,
) -> DataFrame:
    """Decode `sheets` of all workbooks into rows prefixed by the file key, `carry` and `sheet`.

    `cells` has one entry per header, in column order, with the `header` and, for non-empty cells,
    the `kind` and `value`. Empty strings count as values only if `empty_text` is set. Spark cannot
    prune columns inside a file, so the `headers` regex selects them by their uppercased header.

    A readable sheet yields its header row (`row_no` 1) and each later row that has a non-empty
    cell. An unreadable sheet yields a single row with the error in `problem`.
    """
    read = partial(
        xlsx.read_sheet, wanted=re.compile(headers, re.DOTALL), empty_text=empty_text
    )
    has_bytes = "file_bytes" in files.columns
    content_col, open_content = (
        ("file_bytes", BytesIO) if has_bytes else ("file_path", _fetch_workbook)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns(content_col)
            for index, (file, sheet) in enumerate(
                zip(batch[content_col], batch["sheet"])
            ):
                source = open_content(file.as_py())
                for rows in _read_rows_or_error(partial(read, source, sheet.as_py())):
                    yield metadata.take(pa.repeat(index, len(rows))).append_column(
                        "row", rows
                    )

    inputs = (
        files.filter(is_workbook())
        .select(
            *FILE_KEY, *carry, content_col, explode(lit(list(sheets))).alias("sheet")
        )
        .repartition(task_count(files.sparkSession), *FILE_KEY, "sheet")
    )
    metadata_schema = inputs.drop(content_col).schema
    schema = StructType(
        [*metadata_schema, StructField("row", DataType.fromDDL(_SHEET_ROW_SCHEMA))]
    )
    return inputs.mapInArrow(decode_batches, schema).select(
        *metadata_schema.names, "row.*"
    )


def _fetch_workbook(path: str) -> BytesIO:
    """Load the file before decoding, so storage errors are not reported as a corrupt workbook."""
    with open_file(path) as stream:
        return BytesIO(stream.read())


def _read_rows_or_error(read_rows: Callable[[], Iterator[tuple]]) -> Iterable[pa.Array]:
    """Return a sheet's rows or one error row. Large sheets are read twice to limit memory use."""

    def read_chunks() -> Iterator[pa.Array]:
        rows = ((row_no, None, cells) for row_no, cells in read_rows())
        return (
            pa.array(chunk, _ARROW_SHEET_ROW)
            for chunk in batched(rows, _ROWS_PER_BATCH)
        )

    buffered, total_bytes = [], 0
    try:
        for chunk in read_chunks():
            total_bytes += chunk.nbytes
            if total_bytes <= MAX_HELD_BYTES:
                buffered.append(chunk)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files fail in the zip, deflate and XML layers with unrelated exception types.
        return [
            pa.array([(None, f"{type(error).__name__}: {error}", [])], _ARROW_SHEET_ROW)
        ]
    return buffered if total_bytes <= MAX_HELD_BYTES else read_chunks()


def header_pattern(*names: str) -> str:
    """Build a `headers` regex that selects the given columns case-insensitively."""
    return "|".join(re.escape(name.upper()) for name in names)


def is_data_row() -> Column:
    """Check whether a decoded row comes after the header row."""
    return coalesce(col("row_no") > xlsx.HEADER_ROW, lit(False))


def assert_readable() -> Column:
    """Return an expression that is true for decoded rows and raises for unreadable workbooks."""
    error_message = concat_ws(": ", *FILE_KEY, "problem")
    return assert_true(col("problem").isNull(), error_message).isNull()


def get_cell_by_header(
    cells: Column, header: Column | str, headers: Column | None = None
) -> Column:
    """Return the first cell with the given header, or null if the header is missing.

    Pass `headers` to override the cells' own headers, for example for a case-insensitive lookup.
    """
    headers = cells["header"] if headers is None else headers
    return get(cells, (array_position(headers, header) - 1).cast("int"))


def cell_value(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type`. A mismatched kind, such as text '349' for a number, is null."""
    kind, value = cell["kind"], cell["value"]
    if isinstance(data_type, NumericType):
        return when(kind == xlsx.NUMBER, value.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(kind == xlsx.BOOLEAN, value == "true")
    if isinstance(data_type, DateType | TimestampNTZType):
        return when(kind == xlsx.DATE, _serial_to_timestamp(value).cast(data_type))
    if isinstance(data_type, StringType):
        return when(kind == xlsx.TEXT, value)
    raise ValueError(f"no cell can hold a {data_type.simpleString()}")


def cell_text(cell: Column) -> Column:
    """Format any cell as a string for reports, with dates as yyyy-MM-dd HH:mm:ss."""
    timestamp = when(cell["kind"] == xlsx.DATE, _serial_to_timestamp(cell["value"]))
    return coalesce(timestamp.cast("string"), cell["value"])


def _serial_to_timestamp(serial_date: Column) -> Column:
    days = serial_date.try_cast("double")
    seconds = when(
        days.between(*_SERIAL_DATE_RANGE), floor(days * xlsx.SECONDS_PER_DAY + 0.5)
    )
    return lit(xlsx.DAY_ZERO).cast("timestamp_ntz") + seconds * expr(
        "INTERVAL 1 SECOND"
    )


def to_typed_rows(
    decoded: DataFrame, schema: StructType, keep_cols: Sequence[str]
) -> DataFrame:
    """Select `keep_cols` and one typed column per field, matching headers case-insensitively."""
    df = decoded.withColumn(
        "upper_headers", transform("cells.header", lambda header: upper(header))
    )
    cell_cols = [
        get_cell_by_header(
            col("cells"), field.name.upper(), col("upper_headers")
        ).alias(f"_{index}")
        for index, field in enumerate(schema)
    ]
    typed_cols = [
        cell_value(col(f"_{index}"), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return df.select(*keep_cols, *cell_cols).select(*keep_cols, *typed_cols)


def read_sheets(
    files: DataFrame, sheet: str = DETAIL_SHEET, schema: StructType | None = None
) -> DataFrame:
    """Read one sheet of every readable workbook into a DataFrame tagged by file and row number.

    With a schema, the result has those columns. Otherwise it has one row per non-empty cell, which
    suits archives whose files differ in layout.
    """
    key_cols = [*FILE_KEY, "row_no"]
    headers = ".*" if schema is None else header_pattern(*schema.names)
    decoded = decode_sheets(files, [sheet], headers)
    if schema is not None:
        return to_typed_rows(decoded.filter(is_data_row()), schema, key_cols)
    cells = decoded.select(*key_cols, explode("cells").alias("cell")).filter(
        "cell.kind IS NOT NULL"
    )
    return cells.select(
        *key_cols, "cell.header", "cell.kind", cell_text(col("cell")).alias("value")
    )


def read_sheet_as_table(files: DataFrame, sheet: str, schema: StructType) -> DataFrame:
    """Read a table exported to the given sheet of the workbooks, failing if any is unreadable."""
    decoded = decode_sheets(
        files, [sheet], header_pattern(*schema.names), empty_text=True
    )
    data_rows = decoded.filter(when(assert_readable(), is_data_row()))
    return materialize(to_typed_rows(data_rows, schema, []), "sheet")
