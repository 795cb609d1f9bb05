import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    create_docs_from_rows,
)
from tests.support import to_multiset
from wavetally.llm.mixing import Margin, fit_mixture, keyword_topic, word_count
from wavetally.llm.queries import (
    TOKEN_SAMPLE_FRACTION,
    fit_balanced_mixture,
    source_mixture,
)
from wavetally.llm.raking import RakingSettings, rake

SOURCE, LANG, TOKENS = "source", "lang", "n_chars"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with correlated source and language, so independent reweighting misses targets."""
    rng, rows = random.Random(2), []
    for doc_id in range(6_000):
        source = rng.choices(["web", "books", "code"], [6, 3, 1])[0]
        lang = (
            "en"
            if rng.random() < {"web": 0.4, "books": 0.7, "code": 0.9}[source]
            else "cs"
        )
        rows.append((doc_id, "", lang, source, rng.randint(50, 150)))
    return create_docs_from_rows(spark, rows)


def shares(df, column: str, weight) -> dict:
    totals = dict(df.groupBy(column).agg(F.sum(weight)).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_targets_are_met_in_expectation_and_approximately_in_sample(docs):
    targets = {
        SOURCE: {"web": 0.4, "books": 0.4, "code": 0.2},
        LANG: {"en": 0.6, "cs": 0.4},
    }
    margins = [
        Margin(col(column), target_shares) for column, target_shares in targets.items()
    ]
    mixture = fit_mixture(docs, margins, col(TOKENS), keep=0.45)
    weighted_df = mixture.weighted()
    sample_df = mixture.sample()
    expected_tokens = col("probability") * col(TOKENS)

    assert mixture.miss < 1e-8
    assert weighted_df.agg(F.sum(expected_tokens) / F.sum(TOKENS)).first()[
        0
    ] == pytest.approx(0.45)
    for column, target_shares in targets.items():
        assert shares(weighted_df, column, expected_tokens) == pytest.approx(
            target_shares
        )
        assert shares(sample_df, column, TOKENS) == pytest.approx(
            target_shares, abs=0.025
        )
    assert to_multiset(sample_df) == to_multiset(
        weighted_df.where("sampled").select(docs.columns)
    )
    repartitioned_mixture = fit_mixture(
        docs.repartition(5), margins, col(TOKENS), keep=0.45
    )
    assert to_multiset(sample_df) == to_multiset(repartitioned_mixture.sample())


def test_high_cardinality_sources_each_meet_their_target_share(docs):
    hosts_df = docs.withColumn(
        SOURCE, expr("IF(doc_id < 2000, 'hot', string(doc_id % 1000))")
    )
    margins = [Margin(col(SOURCE), exponent=0.5)]
    weighted_df = fit_mixture(hosts_df, margins, col(TOKENS), keep=0.3).weighted()
    sqrt_shares = {
        host: share**0.5 for host, share in shares(hosts_df, SOURCE, TOKENS).items()
    }
    target_shares = {
        host: sqrt_share / sum(sqrt_shares.values())
        for host, sqrt_share in sqrt_shares.items()
    }
    assert shares(
        weighted_df, SOURCE, col("probability") * col(TOKENS)
    ) == pytest.approx(target_shares)


def test_distributed_raking_matches_in_memory_probabilities(docs):
    hosts_df = docs.withColumn(
        SOURCE, expr("IF(source = 'web', NULL, source || doc_id % 40)")
    )
    margins = [Margin(col(SOURCE), exponent=0.8), Margin(col(LANG), {"en": 0.6})]
    in_memory, distributed = (
        fit_mixture(
            hosts_df,
            margins,
            col(TOKENS),
            0.6,
            RakingSettings(max_sweeps=2, held_cells=max_cells),
        )
        for max_cells in (1_000, 10)
    )
    assert distributed.miss == pytest.approx(in_memory.miss) and in_memory.miss > 0
    assert to_multiset(distributed.weighted()) == to_multiset(in_memory.weighted())


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(docs):
    margin = Margin(col(SOURCE), {"code": 0.5, "web": 0.5})
    mixture = fit_mixture(docs, [margin], col(TOKENS), keep=0.4)
    probabilities = dict(
        mixture.weighted().select(SOURCE, "probability").distinct().collect()
    )
    assert probabilities == pytest.approx({"code": 1, "web": 0.5, "books": 0}, abs=0.02)


def test_raking_preserves_odds_ratio_and_reports_conflicting_targets():
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    mass = np.array([80.0, 20, 30, 70])
    (row_factors, column_factors), residual = rake(
        codes, mass, [np.array([10.0, 30]), np.array([25.0, 15])]
    )
    a, b, c, d = mass * row_factors[codes[0]] * column_factors[codes[1]]
    assert (a + b, a + c, a * d / (b * c), residual) == pytest.approx(
        (10, 25, 28 / 3, 0), abs=1e-6
    )

    identical_codes = [np.array([0, 1])] * 2
    assert (
        rake(identical_codes, mass[:2], [np.array([5.0, 15]), np.array([15.0, 5])])[1]
        > 0.4
    )


def test_counts_words_and_derives_topic_from_most_frequent_long_word(spark):
    texts = [
        None,
        "a a a Football, football harvest",
        "FOOTBALL",
        "harvest harvest football",
    ]
    features_df = create_docs_from_texts(spark, texts).select(
        word_count(col("text")), keyword_topic(col("text"), 1000)
    )
    counts, topics = zip(*features_df.collect())
    assert counts == (0, 6, 1, 3)
    assert topics[0] == 0 and topics[1] == topics[2] != topics[3]


def test_edge_case_rows_get_probabilities_and_duplicates_are_sampled_consistently(
    spark,
):
    docs = create_edge_case_docs(spark)
    mixture = fit_balanced_mixture(docs)
    rows = mixture.weighted().select("doc_id", "probability", "sampled").collect()
    assert len(rows) == docs.count() and to_multiset(mixture.sample()) <= to_multiset(
        docs
    )
    assert all(
        0 <= probability <= 1 and sampled is not None
        for _, probability, sampled in rows
    )
    assert len({row for row in rows if row.doc_id == 7}) == 1
    for texts in ([], [None, ""]):
        blank_docs = create_docs_from_texts(spark, texts)
        assert fit_balanced_mixture(blank_docs).sample().count() == len(texts)


def test_sample_corpus_matches_temperature_scaled_shares_for_every_attribute(
    spark, data_root
):
    mixture_pdf = source_mixture(spark, str(data_root / "sf0.01")).toPandas()
    mixture_pdf["expected"] = (
        mixture_pdf.tokens
        * mixture_pdf.probability
        / mixture_pdf.tokens.sum()
        / TOKEN_SAMPLE_FRACTION
    )
    for column, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.8}.items():
        totals = mixture_pdf.groupby(column)[["tokens", "expected"]].sum()
        scaled_tokens = totals.tokens**exponent
        assert list(totals.expected) == pytest.approx(
            list(scaled_tokens / scaled_tokens.sum()), abs=1e-3
        )
