from pathlib import Path

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    generate_words,
    replace_words,
    create_docs_from_rows,
    join_words,
)
from tests.support import to_multiset, table, values
from wavetally.workspace import materialize

CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(260, 280)
LEAKS = range(280, 290)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Directory of a synthetic corpus with clean, toxic, duplicate and contaminated ID ranges."""
    benchmark_item = generate_words("item", 30)
    texts = [join_words(generate_words(doc_id, 80)) for doc_id in CLEAN]
    texts += [join_words(generate_words(doc_id, 80), ["grobnik"]) for doc_id in TOXIC]
    texts += [
        join_words(replace_words(generate_words(doc_id % 7, 80), range(doc_id % 2)))
        for doc_id in COPIES
    ]
    texts += [
        join_words(
            generate_words(doc_id, 80), replace_words(benchmark_item, [doc_id % 30])
        )
        for doc_id in LEAKS
    ]
    rows = [
        (doc_id, text, "en", "web" if doc_id % 4 else "books", len(text))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": create_docs_from_rows(spark, rows),
        "labels": table(
            spark,
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in TOXIC)) for doc_id in range(240)],
        ),
        "benchmark": table(
            spark, "item_id bigint, text string", [(1, join_words(benchmark_item))]
        ),
    }
    tables_dir: Path = tmp_path_factory.mktemp("planted")
    for name, df in tables.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


def collect_stage_results(spark, docs, data_dir: str) -> list:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_removes_only_its_target_rows(spark, planted_dir, tmp_path):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    non_toxic_df, deduplicated_df, clean_df, mixed_df, sharded_df = (
        collect_stage_results(spark, docs, planted_dir)
    )

    assert values(non_toxic_df, "doc_id") == [*CLEAN, *COPIES, *LEAKS]
    assert values(deduplicated_df, "doc_id") == [*CLEAN, *LEAKS]
    assert values(clean_df, "doc_id") == list(CLEAN)
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert (
        100 < mixed_df.count() < 140 and source_counts["books"] / mixed_df.count() > 0.3
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(mixed_df)
    corpus_pipeline.main([planted_dir, str(tmp_path / "shards")])
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == to_multiset(sharded_df)


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, planted_dir):
    text_with_invalid_utf8 = expr("IF(doc_id = 4, CAST(X'61FF20C3' AS STRING), text)")
    docs = create_edge_case_docs(spark).withColumn("text", text_with_invalid_utf8)
    *_, clean_df, mixed_df, sharded_df = collect_stage_results(spark, docs, planted_dir)
    assert {None, 1, 2, 3, 4} <= set(values(clean_df, "doc_id"))
    assert 0 < sharded_df.count() == mixed_df.count()
    assert collect_stage_results(spark, create_docs_from_texts(spark, []), planted_dir)[
        -1
    ].isEmpty()
