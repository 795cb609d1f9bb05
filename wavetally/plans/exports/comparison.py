"""The comparison report: new rows, missing rows and changed cells between two exports."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from wavetally.functions.values import named
from wavetally.operators.columns import (
    TABLE_METADATA_RULES,
    IgnoreRules,
    select_or_null,
)
from wavetally.operators.diff import diff_tables
from wavetally.plans.exports import PAYER_KEY
from wavetally.sources.files import SharedPath
from wavetally.sources.reports import is_report, read_report, write_report
from wavetally.vocabulary import (
    AMBIGUOUS_SHEET,
    CHANGES_SHEET,
    COLUMN_HEADER,
    DETAIL_SHEET,
    ONE_SIDED_SHEET,
    SOURCE_HEADER,
)

_MAX_ERROR_EXAMPLES = 5


class AmbiguousKeysError(ValueError):
    """Raised when a strict comparison finds keys whose rows cannot be matched one-to-one."""


@dataclass(frozen=True)
class Comparison:
    """The path of a saved comparison and the labels of its old and new exports."""

    path: str
    labels: tuple[str, str]

    def findings(self, spark: SparkSession) -> DataFrame:
        """Union the three saved sheets, tagging rows 'new', 'missing', 'changed' or 'ambiguous'."""
        old_label, new_label = self.labels
        changed = read_report(spark, self.path, CHANGES_SHEET).withColumnsRenamed(
            {COLUMN_HEADER: "sloupec", old_label: "old_value", new_label: "new_value"}
        )
        kind = when(named(SOURCE_HEADER) == old_label, "missing").otherwise("new")
        sheets = [
            changed.withColumn("kind", lit("changed")),
            read_report(spark, self.path, ONE_SIDED_SHEET).withColumn("kind", kind),
            read_report(spark, self.path, AMBIGUOUS_SHEET).withColumn(
                "kind", lit("ambiguous")
            ),
        ]
        changes, one_sided, ambiguous = (
            select_or_null(sheet, ["kind", *changed.columns]) for sheet in sheets
        )
        return changes.union(one_sided).union(ambiguous)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or a report's Detail sheet (in any format), keeping its own schema."""
    location = SharedPath(spark, path)
    if (
        is_report(spark, path)
        or location.is_folder()
        and (location / DETAIL_SHEET).exists()
    ):
        return read_report(spark, path, DETAIL_SHEET)
    return spark.read.parquet(path)


def compare_exports(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    out_dir: str,
    keys: Sequence[str] = PAYER_KEY,
    ignore: IgnoreRules = TABLE_METADATA_RULES,
    strict: bool = False,
    run_at: datetime | None = None,
    file_format: str = "parquet",
) -> Comparison:
    """Compare two saved exports by key and write the report alongside earlier ones in `out_dir`.

    Duplicate keys present in both exports go to a separate sheet so they do not block the rest of
    the comparison. In `strict` mode they raise `AmbiguousKeysError` before the report is written.
    """
    old = read_export(spark, old_path)
    new = read_export(spark, new_path)
    labels = _labels(old_path, new_path)
    diff = diff_tables(old, new, keys, labels, ignore=ignore)
    if strict and (examples := diff.ambiguous.take(_MAX_ERROR_EXAMPLES)):
        raise AmbiguousKeysError(
            f"shared keys repeat, such as {[tuple(key) for key in examples]}"
        )
    changes = diff.changes.withColumnsRenamed(
        {"sloupec": COLUMN_HEADER, "old_value": labels[0], "new_value": labels[1]}
    )
    sheets = {
        ONE_SIDED_SHEET: diff.one_sided,
        CHANGES_SHEET: changes,
        AMBIGUOUS_SHEET: diff.ambiguous,
    }
    return Comparison(
        write_report(sheets, out_dir, "comparison", run_at, file_format), labels
    )


def _labels(old_path: str, new_path: str) -> tuple[str, str]:
    old, new = (
        posixpath.basename(path.rstrip("/")).removesuffix(".parquet")
        for path in (old_path, new_path)
    )
    return (f"{old}_old", f"{new}_new") if old.lower() == new.lower() else (old, new)
