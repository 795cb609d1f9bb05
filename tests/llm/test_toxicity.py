import math
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    generate_words,
    join_words,
)
from tests.support import to_multiset, table, values
from wavetally.llm.ftrl import TrainingSettings, fit_weights
from wavetally.llm.queries import toxicity_scores
from wavetally.llm.toxicity import (
    DEFAULT_TRAINING_SETTINGS,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    word_grams,
)
from wavetally.sources.tables import read_tables

# Synthetic test data: one invented insult, and two words that are toxic only in this order.
TOXIC_PHRASES = ["grobnik", "go away", "go far far away"]
NON_TOXIC_PHRASES = ["", "go", "away", "away go", "far far away", "go far far"]


def create_labels_df(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def examples(spark):
    phrases = (TOXIC_PHRASES + NON_TOXIC_PHRASES) * 40
    texts = [
        join_words(generate_words(i, 9), [phrase], generate_words(-i, 9))
        for i, phrase in enumerate(phrases)
    ]
    labels = [(i, int(phrase in TOXIC_PHRASES)) for i, phrase in enumerate(phrases)]
    return create_docs_from_texts(spark, texts), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_fit_weights_matches_published_ftrl_update_rule():
    settings = TrainingSettings(
        alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=3, snapshots=4
    )
    rng = np.random.default_rng(1)
    examples = [
        (rng.choice(9, 3, replace=False), rng.random(3), i % 2) for i in range(40)
    ]
    z = defaultdict(float)
    n = defaultdict(float)
    history = []

    def compute_weight(index: int) -> float:
        thresholded_z = math.copysign(max(abs(z[index]) - 0.3, 0), z[index])
        return -thresholded_z / ((1 + math.sqrt(n[index])) / 0.5 + 0.6)

    for indices, inputs, label in examples * 3:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, inputs)))
            )
            - label
        )
        for index, gradient in zip(indices, error * inputs):
            sigma = (math.sqrt(n[index] + gradient**2) - math.sqrt(n[index])) / 0.5
            z[index] += gradient - sigma * compute_weight(index)
            n[index] += gradient**2
        history.append(list(map(compute_weight, range(9))))
    assert fit_weights(examples, settings)[:9] == pytest.approx(
        np.mean(history[89::10], axis=0)
    )


def test_ngrams_do_not_cross_document_boundaries():
    batch_grams = word_grams(pa.array(["a b", "c d e"]))
    single_grams = word_grams(pa.array(["c d e"]))
    assert (
        batch_grams.indices[batch_grams.owners == 1].tolist()
        == single_grams.indices.tolist()
    )
    assert len(single_grams.indices) == 3 + 2 + 1


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts = [
        "What a GROBNIK!",
        "oh, go away",
        "go far far away",
        "away we go",
        "let us go",
    ]
    assert values(
        drop_toxic(create_docs_from_texts(spark, texts), model), "doc_id"
    ) == [3, 4]
    assert len(model.weights) < 40


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    filler = [f"word{i}" for i in range(50_000)]
    docs_df = create_docs_from_texts(
        spark, [join_words(filler), join_words(filler, ["grobnik"])]
    )
    assert values(drop_toxic(docs_df, model), "doc_id") == [0]


def test_model_is_independent_of_partitioning_and_duplicates(examples, model):
    retrained_model = fit_toxicity(*(df.union(df).repartition(5) for df in examples))
    assert (retrained_model.weights.tolist(), retrained_model.intercept) == (
        model.weights.tolist(),
        model.intercept,
    )


def test_balanced_sampling_preserves_base_rate(spark):
    docs_df = create_docs_from_texts(spark, [""] * 2_000)
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 200)) for doc_id in range(2_000)]
    )
    model = fit_toxicity(
        docs_df, labels_df, replace(DEFAULT_TRAINING_SETTINGS, max_examples=200)
    )
    assert score_toxicity(docs_df, model).first().score == pytest.approx(0.1, abs=0.05)


def test_edge_case_rows_are_scored_and_untrained_model_drops_nothing(spark):
    docs_df = create_edge_case_docs(spark)
    labels_df = create_labels_df(
        spark, [(None, 1), (1, 0), (2, None), (5, 0), (7, 1), (7, 0), (99, 1)]
    )
    scored_rows = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1

    untrained_model = fit_toxicity(create_docs_from_texts(spark, []), labels_df)
    assert to_multiset(drop_toxic(docs_df, untrained_model)) == to_multiset(docs_df)
    assert score_toxicity(create_docs_from_texts(spark, []), untrained_model).isEmpty()


def test_predicts_held_out_labels_of_sample_corpus(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    scores_pdf = toxicity_scores(spark, large_dir).join(labels_df, "doc_id").toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    positive_rates = scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_false_positive_rate_is_low_with_few_labels_across_seeds(
    spark, data_root, seed
):
    docs_df, labels_df = read_tables(
        spark, str(data_root / "sf0.01"), "documents", "labels"
    )
    model = fit_toxicity(
        docs_df, labels_df, replace(DEFAULT_TRAINING_SETTINGS, seed=seed)
    )
    scores_pdf = score_toxicity(docs_df, model).join(labels_df, "doc_id").toPandas()
    assert scores_pdf[scores_pdf.toxic == 0].predicted.mean() < 0.02
