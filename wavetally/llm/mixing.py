"""Sample a corpus so that its tokens match target distributions over several attributes at once.

Raking fits a factor for every source, language or topic, regardless of cardinality. A document's
sampling probability is the product of its factors, capped at 1.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    make_valid_utf8,
    struct,
    try_divide,
    when,
)

from wavetally.llm.documents import deterministic_rand, limit_arrow_batch_size
from wavetally.llm.ftrl import Features, hash_to_feature_index
from wavetally.llm.raking import (
    RakingSettings,
    rake_in_memory,
    rake_on_cluster,
    sum_tokens_by_value,
)
from wavetally.llm.words import Words, slices
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

KEYWORD_BYTES = 6


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target share of sampled tokens for each of its values.

    `shares` sets explicit targets. If they sum to less than 1, all other values and null share the
    remainder. Without `shares`, each value (including null) gets its current share raised to
    `exponent`: 1 preserves the distribution and 0 makes it uniform. Shares are normalised to sum to 1.
    """

    attribute: Column
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def value(self) -> Column:
        """Return the attribute as a string. If `shares` is set, unlisted values become null."""
        string_value = self.attribute.cast("string")
        return (
            string_value
            if self.shares is None
            else when(string_value.isin(*self.shares), string_value)
        )

    def share(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalised target share for a value with the given token count."""
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        explicit_shares = (
            when(value == name, share) for name, share in self.shares.items()
        )
        return coalesce(
            *explicit_shares, lit(max(round(1.0 - sum(self.shares.values()), 12), 0.0))
        )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: each `doc` with its `cell` and `probability`, and the maximum share error.

    Duplicate rows are either all sampled or all excluded.
    """

    rows: DataFrame
    miss: float

    def weighted(self, seed: int = 0) -> DataFrame:
        """Return all documents with `cell`, `probability` and `sampled` columns added."""
        extra_columns = {"cell": col("cell"), "probability": col("probability")}
        doc = col("doc")
        for name, value in {**extra_columns, "sampled": _is_sampled(seed)}.items():
            doc = doc.withField(name, value)
        return self.rows.select(doc.alias("doc")).select("doc.*")

    def sample(self, seed: int = 0) -> DataFrame:
        """Return the sampled documents with their original columns."""
        return self.rows.filter(_is_sampled(seed)).select("doc.*")


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), dtype=np.int64)
        for chunk in slices(texts):
            counts[chunk] = Words.between_spaces(texts[chunk]).counts
        return pa.array(counts)

    return count_words(text)


def keyword_topic(text: Column, num_topics: int) -> Column:
    """Approximate a zero-based topic id by hashing the most frequent long word.

    Intended for corpora without topic labels. Ties are broken by hash, and a text with no long
    words gets topic 0.
    """

    @arrow_udf("int")
    def assign_topics(texts: pa.Array) -> pa.Array:
        top_keywords = np.zeros(len(texts), dtype=np.int64)
        for chunk in slices(texts):
            words = Words.normalised(texts[chunk])
            is_long = words.lengths >= KEYWORD_BYTES
            features = Features.counted(
                words.owners()[is_long], hash_to_feature_index(words.hashes()[is_long])
            )
            np.maximum.at(
                top_keywords[chunk],
                features.owners,
                features.values << 32 | features.indices,
            )
        return pa.array((top_keywords & 0xFFFFFFFF) % num_topics, pa.int32())

    return assign_topics(make_valid_utf8(text))


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    keep: float,
    settings: RakingSettings = RakingSettings(),
) -> Mixture:
    """Fit sampling probabilities that retain the fraction `keep` of `tokens` and match `margins`.

    Documents are never upsampled: a value with too few tokens is included in full, and its
    shortfall is redistributed proportionally. Null token counts are treated as 0, and those
    documents are sampled at the same rate as the rest of their cell. Empty input gives an empty sample.

    At most `settings.held_cells` cells are broadcast: all of them if they fit, otherwise only the
    large ones. Only documents in the remaining cells are shuffled, so a large source cannot skew the join.
    """
    if not 0 < keep <= 1:
        raise ValueError("keep must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    cell = array(*(margin.value() for margin in margins)).alias("cell")
    doc_tokens = docs.select(cell, coalesce(tokens, lit(0)).alias("tokens"))
    aggregates = F.sum("tokens").cast("double").alias("tokens"), count("*").alias(
        "documents"
    )
    cells = materialize(doc_tokens.groupBy("cell").agg(*aggregates), "cells")
    num_cells, num_docs, total_tokens = cells.agg(
        count("*"), F.sum("documents"), F.sum("tokens")
    ).first()
    targets = _allocate_token_budget(cells, margins, keep * (total_tokens or 0))

    rows = docs.select(struct("*").alias("doc"), cell)
    if num_cells <= settings.held_cells:
        fitted_cells, max_error = rake_in_memory(cells, targets, len(margins), settings)
        return Mixture(
            join_lookup(rows, broadcast(fitted_cells), ["cell"], nulls_match=True),
            max_error,
        )
    fitted_cells, max_error = rake_on_cluster(cells, targets, len(margins), settings)
    large_cells = broadcast(
        fitted_cells.filter(col("documents") * settings.held_cells >= num_docs)
    )
    small_cell_rows = rows.join(large_cells, "cell", "anti").join(fitted_cells, "cell")
    return Mixture(rows.join(large_cells, "cell").union(small_cell_rows), max_error)


def _is_sampled(seed: int) -> Column:
    return deterministic_rand(seed, "doc.doc_id", "doc.text") < col("probability")


def _allocate_token_budget(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> DataFrame:
    """Allocate the budget as a `target` per `margin` and `value`, capped at the available tokens.

    Each margin's tokens-per-share rate is increased until no additional value reaches its cap.
    """
    tokens = col("tokens")
    share = col("share")
    margin_index = col("margin")
    shares = array(*(margin.share(col("value"), tokens) for margin in margins))
    value_shares = materialize(
        sum_tokens_by_value(cells).withColumn("share", shares[margin_index]), "shares"
    )
    rates, num_capped = [0.0] * len(margins), None
    while True:
        requested_tokens = lit(rates)[margin_index] * share
        is_capped = tokens <= requested_tokens
        remaining_budget = budget - F.sum(when(is_capped, tokens).otherwise(0))
        rate = try_divide(remaining_budget, F.sum(when(~is_capped, share))).alias(
            "rate"
        )
        margin_stats = (
            value_shares.groupBy(margin_index)
            .agg(rate, count_if(is_capped).alias("whole"))
            .collect()
        )
        prev_num_capped = num_capped
        num_capped = sum(row.whole for row in margin_stats)
        if num_capped == prev_num_capped:
            return value_shares.select(
                margin_index, "value", least(tokens, requested_tokens).alias("target")
            )
        for row in margin_stats:
            rates[row.margin] = max(rates[row.margin], row.rate or 0.0)
