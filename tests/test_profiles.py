"""Tests that profiles are exact on edge cases and limit the number of groups per task."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from operator import itemgetter

import pytest

from tests.support import (
    to_multiset,
    collect_plan_metrics,
    service,
    create_services_df,
    settings,
)
from wavetally.plans.quality.profiles import (
    KEY_CANDIDATES,
    column_profile,
    key_discovery,
)

NO_AQE_CONFIG = {"spark.sql.adaptive.enabled": "false"}


def own_account(no: int, **values) -> dict:
    references = {"ca_ref_no": f"CA{no}", "cu_ref_no": f"CU{no}"}
    return (
        service(no, 7, "03-01", service_id=no, service_type="TV", **references) | values
    )


def make_edge_case_services() -> list[dict]:
    """Build rows with nulls, empty and padded strings, payer skew, duplicates and a reused ID."""
    rows = [
        service(
            [1, 1, i, None][i % 4],
            7,
            ["03-01", "03-01", "03-01 12:00", "03-02", None][i % 5],
            service_id=[i, i % 4, None][i % 3],
            ca_ref_no=["a", "A", "a ", "", None, "a", "a"][i % 7],
            cu_ref_no=None if i % 11 < 3 else f"CU{i % 2}",
            service_type=["TV", "INET", None][i // 7 % 3],
        )
        for i in range(150)
    ]
    return [*rows, *rows[:20], rows[0] | {"service_type": "MAIL"}]


def find_keys_brute_force(rows: list[dict], columns: tuple[str, ...]) -> Counter:
    dedup_key = itemgetter("report_id", "report_date", *columns)
    distinct_rows = {dedup_key(row): row for row in rows if row["report_date"]}.values()
    key_stats = []
    for key_cols in [*combinations(columns, 1), *combinations(columns, 2)]:
        keys = [
            tuple(row[name] for name in ("report_date", *key_cols))
            for row in distinct_rows
        ]
        sizes = Counter(key for key in keys if None not in key).values()
        nulls = len(keys) - sum(sizes)
        duplicates = sum(size for size in sizes if size > 1)
        key_stats.append(
            (",".join(key_cols), nulls, len(sizes), duplicates, max(sizes, default=0))
        )
    return to_multiset(key_stats)


@pytest.mark.parametrize("hot_key_rows", [0, 12, 1_000])
def test_key_discovery_is_exact_for_any_hot_key_threshold(spark, hot_key_rows):
    rows = make_edge_case_services()
    result = key_discovery(create_services_df(spark, *rows), hot_key_rows=hot_key_rows)
    assert to_multiset(result) == find_keys_brute_force(rows, KEY_CANDIDATES)


@pytest.mark.parametrize(
    "columns", [("service_id",), ("ca_ref_no",), ("platce_id", "ca_ref_no")]
)
def test_key_discovery_accepts_custom_candidate_columns(spark, columns):
    rows = make_edge_case_services()
    result = key_discovery(create_services_df(spark, *rows), columns)
    assert to_multiset(result) == find_keys_brute_force(rows, columns)


def test_key_discovery_lists_all_candidates_for_empty_table(spark):
    assert to_multiset(
        key_discovery(create_services_df(spark))
    ) == find_keys_brute_force([], KEY_CANDIDATES)


def test_key_discovery_shuffles_rows_per_column_not_per_candidate(spark):
    services = create_services_df(spark, *map(own_account, range(1_000)))
    with settings(spark, NO_AQE_CONFIG):
        shuffle_counts = collect_plan_metrics(
            key_discovery(services), "Exchange", "shuffleRecordsWritten"
        )
    # Six shuffles (deduplication, coarse aggregation and four columns), plus some bucket counts.
    assert sum(shuffle_counts) < 6 * 1_000 + 2_000


def test_key_discovery_preaggregates_hot_keys_before_shuffle(spark):
    services = create_services_df(spark, *(own_account(1) for _ in range(1_000)))
    with settings(spark, NO_AQE_CONFIG):
        result = key_discovery(services, hot_key_rows=100)
        shuffle_counts = collect_plan_metrics(
            result, "Exchange", "shuffleRecordsWritten"
        )
    *other_counts, dedup_count = sorted(shuffle_counts)
    assert dedup_count == 1_000
    assert max(other_counts) < 100


def test_column_profile_is_exact_with_nulls_duplicates_and_null_dates(spark):
    services = create_services_df(spark, *make_edge_case_services())
    cells = defaultdict(list)
    expected = []
    for row in services.collect():
        for name, value in row.asDict().items():
            cells[row.report_date and row.report_date.date(), name].append(value)
    for (day, name), values in cells.items():
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        distinct_count = len(set(values) - {None})
        expected.append(
            (day, name, len(values), values.count(None), distinct_count, max_length)
        )
    assert to_multiset(column_profile(services)) == to_multiset(expected)


def test_column_profile_is_empty_for_empty_table(spark):
    assert column_profile(create_services_df(spark)).isEmpty()


def test_column_profile_aggregates_identifier_columns_separately(spark):
    services = create_services_df(spark, *map(own_account, range(1_000)))
    with settings(spark, NO_AQE_CONFIG):
        group_counts = collect_plan_metrics(
            column_profile(services), "HashAggregate", "numOutputRows"
        )
    assert max(group_counts) == 1_000


def test_column_profile_scans_each_column_once_except_report_date(spark, tmp_path):
    create_services_df(spark, own_account(1)).write.parquet(str(tmp_path / "services"))
    services = spark.read.parquet(str(tmp_path / "services"))
    plan = column_profile(services)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[(.*?)]", plan)
    scan_counts = Counter(re.findall(r"(\w+)#", ",".join(scans)))
    assert scan_counts == dict.fromkeys(services.columns, 1) | {
        "report_date": len(scans)
    }
