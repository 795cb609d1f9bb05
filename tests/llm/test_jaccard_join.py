import random
from dataclasses import replace
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    generate_words,
    replace_words,
    shingle_set,
    join_words,
)
from tests.support import to_multiset, settings, values
from wavetally.catalog import get_sql_definition
from wavetally.llm.documents import ARROW_BATCH_CONFIG_KEY
from wavetally.llm.jaccard import geometry, regions
from wavetally.llm.jaccard.join import (
    DEFAULT_JOIN_SETTINGS,
    drop_near_duplicates,
    link_similar,
)
from wavetally.llm.queries import near_copy_groups
from wavetally.llm.words import iter_shingle_sets

LOW_LIMIT_SETTINGS = replace(
    DEFAULT_JOIN_SETTINGS,
    pivots=4,
    leaf_documents=3,
    region_load=1_500,
    document_load=10,
    bucket_shingles=2_000,
    hot_documents=8,
)


def link_similar_brute_force(texts: list, threshold_percent: int = 80) -> list[tuple]:
    shingles = list(map(shingle_set, texts))
    components = [{i} for i in range(len(texts))]
    link_counts = [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingles[left] & shingles[right])
        if intersection_size and 100 * intersection_size >= threshold_percent * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        (i, len(shingles[i]), min(components[i]), link_counts[i])
        for i in range(len(texts))
    ]


def make_near_duplicate_texts() -> list:
    """Build varied near-duplicate groups.

    The first text contains every base text, so it acts as the anchor for their groups.
    """
    rng = random.Random(3)
    bases = [generate_words(i, 90) for i in range(7)]
    texts = [join_words(*bases), None, "", "Two words", "two\tWORDS", "two words more"]
    for i, base in enumerate(bases):
        for _ in range(45 if i == 0 else 12):
            edit_positions = rng.sample(range(90), rng.randrange(4))
            texts.append(
                join_words(
                    replace_words(base, edit_positions, rng.choice("xy"))[
                        rng.randrange(3) :
                    ]
                )
            )
    chain_words = generate_words("road", 400)
    texts += [
        join_words(chain_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [join_words(generate_words("form", 60), [f"ticket{i}"]) for i in range(10)]
    texts += [
        join_words(generate_words("notice", 64), generate_words(f"own{i}", 9))
        for i in range(10)
    ]
    return texts


@pytest.mark.parametrize("percent", [80, 55])
def test_components_and_links_match_brute_force(spark, percent):
    texts = make_near_duplicate_texts()
    actual_df = link_similar(
        create_docs_from_texts(spark, texts),
        replace(DEFAULT_JOIN_SETTINGS, percent=percent),
    )
    assert to_multiset(actual_df) == to_multiset(
        link_similar_brute_force(texts, percent)
    )


@pytest.fixture
def region_loads(monkeypatch) -> dict[str, int]:
    """Record the load of each region assigned to a task. Populated when a join runs."""
    original_cut_to_size = regions._cut_to_size
    loads = {}

    def cut_to_size_spy(*args):
        members_df, core_links = original_cut_to_size(*args)
        loads.update(members_df.groupBy("region").sum("load").collect())
        return members_df, core_links

    monkeypatch.setattr(regions, "_cut_to_size", cut_to_size_spy)
    return loads


def test_splitting_regions_across_tasks_bounds_load_and_preserves_links(
    spark, region_loads
):
    texts = make_near_duplicate_texts()
    assert to_multiset(
        link_similar(create_docs_from_texts(spark, texts), LOW_LIMIT_SETTINGS)
    ) == to_multiset(link_similar_brute_force(texts))
    assert any("/" in name for name in region_loads) and any(
        "+" in name for name in region_loads
    )
    assert max(region_loads.values()) <= 3 * LOW_LIMIT_SETTINGS.region_load


def test_regions_spanning_multiple_arrow_batches_preserve_links(spark):
    texts = make_near_duplicate_texts()
    with settings(spark, {ARROW_BATCH_CONFIG_KEY: "2k"}):
        assert to_multiset(
            link_similar(create_docs_from_texts(spark, texts), LOW_LIMIT_SETTINGS)
        ) == to_multiset(link_similar_brute_force(texts))


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, region_loads
):
    rng = random.Random(8)
    base = generate_words("base", 200)
    texts = [
        join_words(replace_words(base, rng.sample(range(200), 2))) for _ in range(300)
    ]
    texts.append(join_words(replace_words(base, [20, 60, 100])))
    assert to_multiset(
        link_similar(create_docs_from_texts(spark, texts), LOW_LIMIT_SETTINGS)
    ) == to_multiset(link_similar_brute_force(texts))
    assert sum(region_loads.values()) < 2 * len(texts) * len(base)


def test_pivot_partitioning_within_a_task_counts_each_link_once():
    texts = [text for text in make_near_duplicate_texts() if text]
    region = pa.table(
        {
            "doc_id": range(len(texts)),
            "shingles": [
                shingles.tobytes() for shingles in iter_shingle_sets(pa.array(texts))
            ],
            "weight": [1] * len(texts),
            "earlier": pa.array([[]] * len(texts), pa.list_(pa.int64())),
            "guest": [0] * len(texts),
        }
    )
    partial_results = list(
        geometry.join_region(region, 0, replace(LOW_LIMIT_SETTINGS, pivots=24))
    )
    result = pa.concat_tables(partial_results)
    link_counts = np.bincount(result["doc_id"], result["links"], len(texts))
    assert len(partial_results) > 5
    assert link_counts.tolist() == [row[3] for row in link_similar_brute_force(texts)]


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = generate_words(1, 14)
    boilerplate = generate_words(2, 44)
    texts = [join_words(words[:size]) for size in (14, 12, 9)]
    texts += [join_words(boilerplate, generate_words(seed, 8)) for seed in "ab"] + [
        join_words(boilerplate)
    ]
    assert link_similar(create_docs_from_texts(spark, texts)).orderBy(
        "doc_id"
    ).collect() == [
        (0, 10, 0, 1),
        (1, 8, 0, 1),
        (2, 5, 2, 0),
        (3, 48, 3, 1),
        (4, 48, 3, 1),
        (5, 40, 3, 2),
    ]


def test_edge_case_rows_are_counted_once_and_only_duplicates_are_dropped(spark):
    docs = create_edge_case_docs(spark)
    min_id = -(1 << 63)
    max_id = (1 << 63) - 1
    results_by_id = {row.doc_id: row[1:] for row in link_similar(docs).collect()}
    assert sorted(results_by_id) == [min_id, *range(1, 9), max_id]
    assert [results_by_id[doc_id] for doc_id in (1, 2, 3, 7, max_id)] == [
        (0, 1, 0),
        (0, 2, 0),
        (0, 3, 0),
        (26, 7, 0),
        (1, min_id, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [min_id, *range(1, 9), None, None]


def test_empty_corpus_has_no_components(spark):
    assert link_similar(create_docs_from_texts(spark, [])).isEmpty()


def test_sample_corpus_groups_match_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.read_parquet(str(data_root / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(get_sql_definition(near_copy_groups))
    actual_df = near_copy_groups(spark, str(data_root / "sf0.01"))
    assert (actual_df.columns, to_multiset(actual_df)) == (
        expected.columns,
        to_multiset(expected.fetchall()),
    )
