"""Validate sketches, samples and fingerprints against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from math import sqrt

import pytest

from tests.support import to_multiset, service, create_services_df
from wavetally.plans.exports import agreement
from wavetally.plans.quality import queries
from wavetally.plans.quality.estimates import (
    distinct_payers,
    payer_sketches,
    snapshot_overlap,
)
from wavetally.plans.snapshots.fingerprints import fingerprints
from wavetally.plans.snapshots.queries import fingerprint_compare
from wavetally.sources.tables import NEW_EXPORT, OLD_EXPORT, read_tables


def group_sets_by_key(relation, key_length: int) -> dict[tuple, set]:
    sets_by_key = defaultdict(set)
    for row in relation.fetchall():
        sets_by_key[row[:key_length]].add(row[key_length:])
    return dict(sets_by_key)


def test_approx_distinct_payers_is_within_tolerance(spark, large_dir, large_duck):
    query = "SELECT wave_id, report_date::DATE, platce_id FROM service_snapshots"
    payers = group_sets_by_key(
        large_duck.sql(f"FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"), 2
    )
    estimates = queries.approx_distinct_payers(spark, large_dir).collect()

    assert to_multiset(row[:2] for row in estimates) == to_multiset(payers)
    for wave, day, *approx_counts in estimates:
        for estimate, window_days in zip(approx_counts, (1, 7, 1000)):
            payer_sets = (
                ids
                for (w, d), ids in payers.items()
                if w == wave and 0 <= (day - d).days < window_days
            )
            assert estimate == pytest.approx(
                len(set().union(*payer_sets)), rel=0.03, abs=1
            )


def test_large_estimates_ignore_row_order_and_duplicates(spark):
    source_df = spark.range(0, 120_000, 1, 1).selectExpr(
        "id div 3 AS platce_id",
        "id div 2 + id % 2 * 20000 AS service_id",
        "7 AS wave_id",
        "make_timestamp_ntz(2026, 3, 1 + id % 2, 0, 0, 0) AS report_date",
    )
    duplicated_df = source_df.union(source_df).repartition(3)
    payers, overlap = (
        [to_multiset(estimator(df)) for df in (source_df, duplicated_df)]
        for estimator in (
            lambda df: distinct_payers(payer_sketches(df)),
            snapshot_overlap,
        )
    )
    assert payers[0] == payers[1]
    assert overlap[0] == overlap[1]
    assert min(payers[0])[2:] == pytest.approx([40_000] * 3, rel=0.03)
    assert min(overlap[0])[2:] == pytest.approx([40_000, 20_000, 20_000], abs=2_000)


def test_approx_snapshot_overlap_is_within_tolerance(spark, large_dir, large_duck):
    query = "SELECT report_date::DATE, service_id FROM service_snapshots"
    services = group_sets_by_key(
        large_duck.sql(f"FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"), 1
    )
    estimates = queries.approx_snapshot_overlap(spark, large_dir).collect()

    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        combinations(sorted(d for (d,) in services), 2)
    )
    for old_day, new_day, *approx_counts in estimates:
        old_ids = services[old_day,]
        new_ids = services[new_day,]
        exact_counts = [
            len(old_ids & new_ids),
            len(old_ids - new_ids),
            len(new_ids - old_ids),
        ]
        assert approx_counts == pytest.approx(
            exact_counts, abs=0.03 * len(old_ids | new_ids)
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_dir, large_duck
):
    delays_by_wave = large_duck.sql("""
        SELECT wave_id, list_sort(list(epoch(loaded_at - report_date)))
        FROM service_snapshots WHERE report_date IS NOT NULL GROUP BY wave_id
    """)
    unchecked_delays = dict(delays_by_wave.fetchall())
    for wave, row_count, *quantiles in queries.approx_delay_quantiles(
        spark, large_dir
    ).collect():
        delays = unchecked_delays.pop(wave)
        assert row_count == len(delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert bisect_left(delays, value) / row_count <= probability + 0.001
            assert bisect_right(delays, value) / row_count >= probability - 0.001
    assert not unchecked_delays


def test_sampled_rates_are_within_tolerance_and_ignore_row_order(spark, large_dir):
    old_df, new_df = read_tables(spark, large_dir, OLD_EXPORT, NEW_EXPORT)
    exact_stats = {
        row.sloupec: row for row in agreement.column_agreement(old_df, new_df).collect()
    }
    sampled_rates = agreement.sampled_change_rate(old_df, new_df).collect()

    assert to_multiset(
        agreement.sampled_change_rate(old_df.repartition(3), new_df.orderBy("fee"))
    ) == to_multiset(sampled_rates)
    assert {row.sloupec for row in sampled_rates} == exact_stats.keys()
    for column, sample_size, rate in sampled_rates:
        pair_count = sum(exact_stats[column][1:6])
        exact_rate = exact_stats[column].change_rate
        assert sample_size == pytest.approx(pair_count / 10, abs=1.2 * sqrt(pair_count))
        assert rate == pytest.approx(
            exact_rate, abs=4 * sqrt(exact_rate * (1 - exact_rate) / sample_size)
        )


def test_fingerprints_match_if_and_only_if_contents_match(spark, duck, data_dir):
    relation = duck.sql("""
        SELECT floor(platce_id / 100)::BIGINT, report_date::DATE,
            * EXCLUDE (report_id, report_date, loaded_at, zavaznost, pocet_dalsich)
        FROM service_snapshots WHERE platce_id IS NOT NULL AND report_date IS NOT NULL
    """)
    contents = group_sets_by_key(relation, 2)
    actual = fingerprint_compare(spark, data_dir).collect()

    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*key, len(rows)) for key, rows in contents.items()
    )
    pairs = {(row.fingerprint, frozenset(contents[row[:2]])) for row in actual}
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({content for _, content in pairs})
        < len(actual)
    )
    for row in actual:
        prior_keys = [
            key for key in contents if key[0] == row.bucket and key[1] < row.report_day
        ]
        assert row.changed == (
            contents[max(prior_keys)] != contents[row[:2]] if prior_keys else None
        )


def test_fingerprint_changes_when_value_shifts_between_columns(spark):
    references = [("ab", None), (None, "ab"), ("a", "b"), ("ab", "")]
    rows = (
        service(1, 7, f"03-0{day}", cu_ref_no=customer, ca_ref_no=account)
        for day, (customer, account) in enumerate(references, 1)
    )
    assert (
        fingerprints(create_services_df(spark, *rows))
        .select("fingerprint")
        .distinct()
        .count()
        == 4
    )
