import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    generate_words,
    join_words,
)
from tests.support import table
from wavetally.llm.quality import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    apply_labelling_functions,
    fit_quality,
    score_quality,
)
from wavetally.llm.queries import quality_scores
from wavetally.llm.word_shapes import ShapedWords


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(3)
    accuracies = [0.95, 0.9, 0.75, 0.6, 0.55]
    true_labels = (rng.random(40_000) < 0.7).astype(int)[:, None]
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.25] = ABSTAIN
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts)

    assert list(model.accuracies()) == pytest.approx(accuracies, abs=0.02)
    assert model.shares[GOOD] == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == JUNK).sum(axis=1)
    accuracy_scores = [
        (predictions == true_labels[:, 0]).mean()
        for predictions in (model.chance_of_good(votes) > 0.5, majority_vote)
    ]
    assert accuracy_scores[0] > accuracy_scores[1] + 0.03

    votes_df = table(spark, "votes array<int>", zip(patterns.tolist()))
    posteriors = [
        probability
        for (probability,) in votes_df.select(model.posterior(col("votes"))).collect()
    ]
    assert posteriors == pytest.approx(list(model.chance_of_good(patterns)))


def test_metrics_are_fractions_of_word_count():
    metrics = ShapedWords.of(pa.array(["go", "go go go NOW!! | I a$ end."])).measures()
    assert {name: 8 * fractions[1] for name, fractions in metrics.items()} == {
        "with_symbols": 2,
        "without_letters": 1,
        "shouted": 1,
        "overpunctuated": 1,
        "irregular": 3,
        "stuttered": 2,
        "in_repeated_pairs": 1,
        "commonest_again": 2,
    }


def test_model_detects_each_junk_type_in_unseen_texts(spark):
    def generate_texts(seed: int) -> list[str]:
        words = generate_words(seed, 60)
        junk_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            join_words(words[:1] * 60),
        ]
        return [
            *(join_words(generate_words(f"{seed}-{i}", 10 * i + 3)) for i in range(12)),
            *junk_texts,
        ]

    model = fit_quality(
        create_docs_from_texts(
            spark, [text for seed in range(25) for text in generate_texts(seed)]
        )
    )
    scored_df = score_quality(
        create_docs_from_texts(spark, generate_texts(99)), model
    ).orderBy("doc_id")
    assert [row.keep for row in scored_df.collect()] == [True] * 12 + [False] * 4


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark):
    docs = create_edge_case_docs(spark)
    scored_df = score_quality(docs, fit_quality(docs)).withColumn(
        "votes", apply_labelling_functions(col("text"))
    )
    rows = scored_df.collect()
    assert len(rows) == docs.count()
    assert all(0 <= row.score <= 1 and 0 <= row.weak_label <= 1 for row in rows)
    blank_text_results = {
        (row.score, row.keep, *set(row.votes))
        for row in rows
        if row.doc_id in (1, 2, 3)
    }
    assert blank_text_results == {(0, False, ABSTAIN)}

    empty_df = create_docs_from_texts(spark, [])
    assert score_quality(empty_df, fit_quality(empty_df)).isEmpty()


def test_sample_corpus_predictions_match_held_out_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored_pdf = quality_scores(spark, large_dir).join(labels_df, "doc_id").toPandas()
    keep_rates = scored_pdf.groupby("quality").keep.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03
