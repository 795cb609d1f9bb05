import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    generate_words,
    replace_words,
    uses_python_udf,
    join_words,
)
from tests.support import to_multiset, table, values
from wavetally.llm.decontamination import (
    SEED_MASKS,
    WINDOW_WORDS,
    drop_contaminated,
    find_overlaps,
)

MAX_MISMATCHES_BY_LENGTH = {
    length: max((length - 7) // 3, 0) for length in range(6, WINDOW_WORDS + 1)
}


def create_benchmark_df(spark, texts):
    return table(spark, "item_id bigint, text string", enumerate(texts))


def find_overlaps_brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    """Compare every window of every benchmark item against every offset of every text."""
    overlaps = []
    for doc_id, text in enumerate(texts):
        doc_words = dict(enumerate(re.findall(r"[^\W_]+", text.lower())))
        for item_id, item in enumerate(map(str.split, items)):
            window_size = min(len(item), WINDOW_WORDS)
            for offset in (
                range(-len(item), len(doc_words))
                if window_size in MAX_MISMATCHES_BY_LENGTH
                else ()
            ):
                matches = [
                    pos
                    for pos, word in enumerate(item)
                    if doc_words.get(pos + offset) == word
                ]
                windows = (
                    [pos for pos in matches if 0 <= pos - start < window_size]
                    for start in matches
                )
                hits = [
                    pos
                    for window in windows
                    if len(window)
                    >= window_size - MAX_MISMATCHES_BY_LENGTH[window_size]
                    for pos in window
                ]
                if hits:
                    first, last = min(hits), max(hits)
                    match_count = sum(first <= pos <= last for pos in matches)
                    overlaps.append(
                        (
                            doc_id,
                            item_id,
                            first + offset,
                            first,
                            last - first + 1,
                            match_count,
                        )
                    )
    return overlaps


@pytest.mark.parametrize(("length", "substitutions"), MAX_MISMATCHES_BY_LENGTH.items())
def test_at_least_one_seed_matches_under_any_allowed_substitutions(
    length, substitutions
):
    seeds = [
        {start + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(length - len(mask) + 1)
    ]
    for positions in combinations(range(length), substitutions):
        assert any(seed.isdisjoint(positions) for seed in seeds)


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_overlaps_match_brute_force_with_and_without_broadcast(spark, broadcast_rows):
    rng = random.Random(5)
    items = [
        generate_words(f"item{length}", length)
        for length in (5, 6, 9, 10, 13, 15, 16, 17, 40, 280)
    ]
    texts = []
    for doc_id in range(120):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 2]) : rng.choice([None, None, 14])]
        edited = replace_words(
            excerpt,
            rng.choices(range(len(excerpt)), k=rng.randrange(len(excerpt) // 3 + 1)),
        )
        texts.append(
            join_words(
                generate_words(doc_id, rng.choice([0, 3, 245, 250])),
                edited,
                generate_words(-doc_id, 2),
            )
        )
    items = list(map(" ".join, items))
    expected = find_overlaps_brute_force(texts, items)
    overlaps_df = find_overlaps(
        create_docs_from_texts(spark, texts),
        create_benchmark_df(spark, items),
        broadcast_rows,
    )
    assert 30 < len(expected) < 100
    assert to_multiset(overlaps_df) == to_multiset(expected)
    assert not uses_python_udf(overlaps_df)


def test_matching_ignores_case_and_punctuation_and_allows_up_to_three_substitutions(
    spark,
):
    item = generate_words("item", 16)
    texts = [
        "!! ".join(item).upper(),
        join_words(replace_words(item, [3, 8, 12])),
        join_words(replace_words(item, [3, 8, 12, 14])),
        join_words(item[:13]),
        join_words(item[:12]),
    ]
    clean_df = drop_contaminated(
        create_docs_from_texts(spark, texts),
        create_benchmark_df(spark, [join_words(item)]),
    )
    assert values(clean_df, "doc_id") == [2, 4]


def test_detects_contamination_per_row_in_edge_cases(spark):
    leaked_texts = [
        join_words(generate_words("long", 60_000)[-20:]),
        *(join_words(generate_words(seed, 30)) for seed in ("twice", "nameless")),
    ]
    docs = create_edge_case_docs(spark)
    benchmark_df = create_benchmark_df(spark, [*leaked_texts, None, ""])
    assert to_multiset(
        find_overlaps(docs, benchmark_df.union(benchmark_df))
    ) == to_multiset(
        [(5, 0, 59_980, 0, 20, 20), (7, 1, 0, 0, 30, 30), (None, 2, 0, 0, 30, 30)]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, docs.count() - 4)


def test_empty_tables_have_no_overlaps(spark):
    texts = [join_words(generate_words(1, 20))]
    assert (
        drop_contaminated(
            create_docs_from_texts(spark, texts), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert find_overlaps(
        create_docs_from_texts(spark, []), create_benchmark_df(spark, texts)
    ).isEmpty()
