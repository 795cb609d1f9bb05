"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from tests.support import (
    entry,
    create_journal_df,
    service,
    create_services_df,
    settings,
)
from wavetally.functions.dates import report_day
from wavetally.operators.joins import exclude_not_in, join_lookup
from wavetally.plans.crosschecks.cases import DiscrepancyRegister
from wavetally.plans.daily import daily_services
from wavetally.plans.exports.queries import diff_cells
from wavetally.plans.reports.queries import service_detail
from wavetally.plans.reports.services import service_summary
from wavetally.plans.snapshots.changes import payer_bag_diff
from wavetally.sources.queries import bound_query
from wavetally.sources.tables import SERVICES, read_table
from wavetally.streaming.load_monitor import LoadMonitor

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_max_group_count(node) -> int:
    group_count = (
        node.metrics().apply("numOutputRows").value()
        if "Aggregate" in node.nodeName()
        else 0
    )
    children = node.children()
    return max(
        [
            group_count,
            *(get_max_group_count(children.apply(i)) for i in range(children.size())),
        ]
    )


def test_service_summary_prunes_partitions_before_cutoff(spark, tmp_path):
    services_df = create_services_df(
        spark, service(1, 7, "03-14"), service(2, 7, "03-15")
    )
    services_df.select("*", report_day()).write.partitionBy("report_day").parquet(
        str(tmp_path / "days")
    )
    summary_df = service_summary(
        spark.read.parquet(str(tmp_path / "days")), "7", date(2026, 3, 15)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*report_day#\d+ >= 2026-03-15",
        get_physical_plan(summary_df),
    )


def test_bound_list_parameters_are_pushed_down_to_both_scans(spark, data_dir):
    assert get_physical_plan(bound_query(spark, data_dir)).count("In(wave_id, [") == 2


def test_service_detail_uses_predicate_pushdown_and_broadcast_anti_join(
    spark, data_dir
):
    plan = get_physical_plan(service_detail(spark, data_dir))
    assert "GreaterThanOrEqual(report_date,2026-03-15T00:00)" in plan
    assert re.search(r"BroadcastHashJoin .* LeftAnti", plan)


def test_not_in_does_not_require_broadcast(spark):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_physical_plan(
            exclude_not_in(spark.range(9), spark.range(3), "id", "id")
        )
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_daily_services_applies_partial_window_group_limit_before_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(
        daily_services(read_table(spark, data_dir, SERVICES), ["fee"])
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_payer_bag_diff_creates_no_aggregation_groups_for_unchanged_days(spark):
    rows = [
        service(
            i, 7, f"03-{day}", service_id=i, tariff="b" if (i, day) == (0, 29) else "a"
        )
        for i in range(50)
        for day in range(10, 30)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        diff_df = payer_bag_diff(create_services_df(spark, *rows))
        assert len(diff_df.collect()) == 2
    assert get_max_group_count(diff_df._jdf.queryExecution().executedPlan()) == 50 + 2


def test_load_monitor_repartitions_input_before_aggregation(spark, tmp_path):
    monitor = LoadMonitor(spark, str(tmp_path))
    metrics_dfs = []
    monitor.table.replace = metrics_dfs.append
    monitor.apply(
        monitor.prepare(create_services_df(spark, service(1, 7, "03-01"))), batch_no=0
    )
    pre_agg_plan = get_physical_plan(*metrics_dfs).rpartition("HashAggregate")[2]
    assert re.search(
        r"Exchange hashpartitioning\(report_id.* REPARTITION_BY_NUM", pre_agg_plan
    )
    assert "SPARK_PARTITION_ID()" in pre_agg_plan


def test_merge_scans_service_log_twice_and_payer_log_once(spark, tmp_path, monkeypatch):
    register = DiscrepancyRegister(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    plans = []

    def merge_day(day: str) -> None:
        services_df = create_services_df(
            spark, service(1, 7, day, service_id=1, service_state="ACTIVE")
        )
        register.merge(services_df, create_journal_df(spark, entry(1, 7, day)))

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    merge_day("03-01")
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    merge_day("03-02")
    scanned_tables = re.findall(
        r"FileScan .*/(services|payers)/data/", "\n".join(plans)
    )
    assert sorted(scanned_tables) == ["payers", "services", "services"]


def test_diff_cells_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_physical_plan(diff_cells(spark, data_dir))
    assert count_shuffles(plan) == 1
    assert "Python" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_aqe_splits_skewed_partition_when_lookup_is_aggregated(spark, how):
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 0).otherwise(id_col % 500).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        join_key, sha1(id_col.cast("string")).alias("load")
    )
    small_scale_skew_config = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_CONFIG | small_scale_skew_config):
        lookup_df = skewed_df.filter("key % 2 = 0").groupBy("key").count()
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
        summary_df = joined_df.groupBy("key").agg(F.max(F.hash("*")))
        summary_df.collect()
    assert "skew=true" in get_physical_plan(summary_df)
