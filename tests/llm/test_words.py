import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingle_set
from wavetally.llm.words import Words, iter_shingle_sets, slices

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé \t\x0b\n\x1c\u00a0\0😀", max_size=60), max_size=8
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None, derandomize=True)
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in iter_shingle_sets(pa.array(texts, pa.string()))
    ]
    reference_sets = list(map(shingle_set, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * 40,
        *("a" * offset + "b" + "a" * (39 - offset) for offset in range(40)),
        "a" * 40 + "\0",
    ]
    assert len(set(Words.between_spaces(pa.array(words)).hashes().tolist())) == len(
        words
    )


def test_normalised_words_ignore_unicode_case_and_punctuation():
    hashes = Words.normalised(pa.array(["„ŽÁBA“, x!!", "žába…x"])).hashes().tolist()
    assert hashes[:2] == hashes[2:]


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * 25, None, "abc", "", "x" * 8, "y"])
    chunks = [
        texts[batch_slice].to_pylist() for batch_slice in slices(texts, slice_bytes=10)
    ]
    assert chunks == [["x" * 25], [None, "abc", "", "x" * 8], ["y"]]
    assert list(slices(texts[:0])) == []
