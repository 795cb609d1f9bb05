"""Ingest journal entries from semicolon-delimited text files with six fields per line."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    get,
    lit,
    size,
    split,
    struct,
    to_date,
    when,
)

from wavetally.functions.dates import parse_report_time
from wavetally.functions.text import is_id, null_if_empty
from wavetally.functions.values import filled
from wavetally.operators.grouping import earliest_by
from wavetally.operators.joins import join_lookup
from wavetally.operators.sequences import number_rows
from wavetally.plans.reports.cancellations import FIRST_CANCELLED, cancelled_accounts
from wavetally.sources.keyed import KeyedTable
from wavetally.sources.stored import StoredTable
from wavetally.vocabulary import ACCOUNT_KEY_COLUMNS
from wavetally.workspace import materialize

# The fields of a line, in order.
ENTRY_COLUMNS = (*ACCOUNT_KEY_COLUMNS, "wave_id", "report_date", "stav")
LINE_KEY = ("file_name", "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed fields, or set `fault` to its first validation error.

    Fields are not trimmed or unquoted. Empty fields become null.
    """
    split_df = lines.filter("line_no > 1").withColumn("fields", split("line_text", ";"))
    raw_fields = {
        name: null_if_empty(get("fields", index))
        for index, name in enumerate(ENTRY_COLUMNS)
    }
    typed_fields = {
        **raw_fields,
        "id_platce": raw_fields["id_platce"].try_cast("bigint"),
        "wave_id": raw_fields["wave_id"].try_cast("bigint"),
        "report_date": parse_report_time(raw_fields["report_date"]),
    }
    parse_error = (
        when(size("fields") != len(ENTRY_COLUMNS), "field_count")
        .when(~is_id(raw_fields["id_platce"]) | ~is_id(raw_fields["wave_id"]), "bad_id")
        .when(
            raw_fields["report_date"].isNotNull() & col("report_date").isNull(),
            "bad_date",
        )
    )
    validated_df = split_df.withColumns(typed_fields).withColumn("fault", parse_error)
    output_fields = (
        when(~filled("fault"), col(name)).alias(name) for name in ENTRY_COLUMNS
    )
    return validated_df.select(*LINE_KEY, "line_text", "fault", *output_fields)


class JournalStore:
    """A journal table partitioned by report day, plus a `quarantine` table for malformed lines."""

    def __init__(self, spark: SparkSession, path: str):
        partition_day = to_date("report_date")
        self.journal = StoredTable(
            spark, f"{path}/journal", partition_day, clustered=True
        )
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", LINE_KEY)

    def start_from(self, journal: DataFrame) -> None:
        """Initialise the store from `journal`. Do nothing if the journal table already exists."""
        if not self.journal.exists:
            (last_id,) = journal.agg(F.max("report_id")).first()
            self.journal.replace(journal, last_report_id=last_id or 0)

    def ingest(self, lines: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
        """Append new entries to the journal and return the `status` of every line.

        The status is a parse error code, 'known' (already stored), 'repeat' (duplicate of an
        earlier line) or 'added'. Added entries get the next sequential report IDs in line order.
        """
        parsed_df = materialize(parse_lines(lines), "parsed-lines")
        invalid_df = parsed_df.filter(filled("fault"))
        self.quarantine.upsert(
            invalid_df.select(*LINE_KEY, "line_text", col("fault").alias("reason"))
        )
        classified_df = materialize(
            self._classify(parsed_df.filter(~filled("fault"))), "judged-lines"
        )
        self._add(classified_df.filter("status = 'added'"), loaded_at or datetime.now())
        return classified_df.union(
            invalid_df.select(*LINE_KEY, "fault", *ENTRY_COLUMNS)
        )

    def _classify(self, valid_df: DataFrame) -> DataFrame:
        line_position = struct(*LINE_KEY)
        existing_df = self.journal.read(self.journal.parts_of(valid_df))
        occurrences = valid_df.select(
            *ENTRY_COLUMNS, line_position.alias("place")
        ).unionByName(existing_df.select(*ENTRY_COLUMNS), allowMissingColumns=True)
        entries = occurrences.groupBy(*ENTRY_COLUMNS).agg(
            F.min("place").alias("first_place"),
            bool_or(~filled("place")).alias("known"),
        )
        status = (
            when(col("known"), "known")
            .when(line_position == col("first_place"), "added")
            .otherwise("repeat")
        )
        joined_df = join_lookup(
            valid_df,
            entries.filter(filled("first_place")),
            ENTRY_COLUMNS,
            nulls_match=True,
        )
        return joined_df.select(*LINE_KEY, status.alias("status"), *ENTRY_COLUMNS)

    def _add(self, new_lines: DataFrame, loaded_at: datetime) -> None:
        last_id = self.journal.progress["last_report_id"]
        entries = number_rows(new_lines, order=LINE_KEY).select(
            (col("row_no") + last_id).alias("report_id"),
            lit(loaded_at.isoformat()).cast("timestamp_ntz").alias("loaded_at"),
            *ENTRY_COLUMNS,
        )
        schema_aligned_df = self.journal.read([]).unionByName(
            entries, allowMissingColumns=True
        )
        self.journal.append(
            schema_aligned_df, last_report_id=last_id + new_lines.count()
        )


def cancellation_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores each account's first cancellation."""
    get_earliest = partial(
        earliest_by,
        keys=ACCOUNT_KEY_COLUMNS,
        column=FIRST_CANCELLED,
        name=FIRST_CANCELLED,
    )
    return KeyedTable(spark, path, ACCOUNT_KEY_COLUMNS, combine=get_earliest)


def merge_cancellations(entries: DataFrame, store: KeyedTable) -> None:
    """Upsert cancellations from journal rows or parsed lines into the store.

    A stored date can only move earlier, so the merge is idempotent and needs no history rescan.
    """
    store.upsert(cancelled_accounts(entries))


def cancellation_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each account's old and new date, labelled 'inserted', 'lowered' or 'unchanged'."""
    previous_df = before.select(
        *ACCOUNT_KEY_COLUMNS,
        col(FIRST_CANCELLED).alias("previous_date"),
        lit(True).alias("known"),
    )
    action = (
        when(~filled("known"), "inserted")
        .when(col(FIRST_CANCELLED).eqNullSafe(col("previous_date")), "unchanged")
        .otherwise("lowered")
    )
    joined_df = join_lookup(
        after, previous_df, ACCOUNT_KEY_COLUMNS, "left", nulls_match=True
    )
    return joined_df.withColumn("action", action).drop("known")
