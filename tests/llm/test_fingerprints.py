import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    create_docs_from_texts,
    jaccard,
    create_edge_case_docs,
    generate_words,
    join_words,
)
from tests.support import table
from wavetally.llm.fingerprints import MinHash, add_fingerprints


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> np.ndarray:
    similarity = minhash.likeness(*(minhash.fingerprint(col(name)) for name in "ab"))
    return np.array(
        table(spark, "a string, b string", pairs).select(similarity).collect()
    )[:, 0]


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("length", [12, 60, 2_000])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, length):
    prefix_length = (length + 4) * 2 // 3
    word_lists = (generate_words(seed, length) for seed in range(150))
    pairs = [
        (
            join_words(words),
            join_words(
                words[:prefix_length], generate_words(words[0], length - prefix_length)
            ),
        )
        for words in word_lists
    ]
    errors = estimate_similarities(spark, MinHash(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.075 if bits == 1 else 0.05)


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"one {i}", f"other {i}") for i in range(400)]
    assert estimate_similarities(spark, MinHash(), pairs).max() < 0.1


def test_fingerprint_ignores_case_and_whitespace_and_covers_full_text(spark):
    prefix = generate_words(1, 20_000)
    shared_prefix_pair = tuple(
        join_words(prefix, generate_words(seed, 20_000)) for seed in (2, 3)
    )
    similarities = estimate_similarities(
        spark,
        MinHash(),
        [("A b\n c", "a B c "), (None, " "), (None, "a"), shared_prefix_pair],
    )
    assert list(similarities[:2]) == [1, 1]
    assert list(similarities[2:]) == pytest.approx([0, 1 / 3], abs=0.1)


def test_edge_case_rows_get_fixed_size_fingerprints(spark):
    docs = create_edge_case_docs(spark)
    minhash = MinHash(bins=64, bits=2)
    fingerprinted_df = add_fingerprints(docs, minhash)
    assert [len(row.fingerprint) for row in fingerprinted_df.collect()] == [
        16
    ] * docs.count()
    assert fingerprinted_df.select(
        minhash.likeness(col("fingerprint"), lit(None).cast("binary"))
    ).first() == (None,)
    assert add_fingerprints(create_docs_from_texts(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="bits must be"):
        MinHash(bits=3)
