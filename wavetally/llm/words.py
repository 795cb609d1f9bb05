"""Words and shingles of a batch of texts as 64-bit hashes, for use inside tasks.

A batch is handled as one array of bytes, so no Python object is made for a word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# Texts are worked off in slices of about this size, which keeps the working arrays in the cache.
SLICE_BYTES = 1 << 20

# The constants of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_NOT_SPACE = np.array(
    [byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)]
)
_LETTER_OR_DIGIT = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values + _HASH_STEP
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The hashes of ordered pairs, of which the first members are hashes already."""
    return mix64(first * _HASH_STEP + np.asarray(second).astype(np.uint64, copy=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of lists of these sizes, the number of its list and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), dtype=bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts. A text longer than a slice is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // slice_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


@dataclass(frozen=True)
class Words:
    """The words of several texts, in order. A null text has none."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """The runs between ASCII white space, as they are written."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """The runs of letters and digits of any script, in lower case."""
        plain = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        return cls._split(plain, _LETTER_OR_DIGIT)

    @classmethod
    def _split(cls, texts: pa.Array, is_word_byte: np.ndarray) -> "Words":
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # The padding ends the last word and lets `hashes` read eight bytes anywhere.
        data = np.frombuffer(b" ".join([*encoded, b" " * 8]), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts, ends = edges[0::2].copy(), edges[1::2]
        text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in encoded]))
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, text_starts))
        )

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A hash of all the bytes of each word."""
        blocks = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,)
        )
        first_blocks = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = combine_hashes(mix64(first_blocks), self.lengths)
        longer = np.flatnonzero(self.lengths > 8)
        owners, places = explode_indices((self.lengths[longer] - 1) // 8)
        word, skipped = longer[owners], 8 * (places + 1)
        wanted = _LOW_BYTE_MASKS[np.minimum(self.lengths[word] - skipped, 8)]
        np.add.at(
            hashes,
            word,
            combine_hashes(
                mix64(blocks[self.starts[word] + skipped] & wanted), skipped
            ),
        )
        return hashes


def shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of `width` words, text by text, and how many each text has.

    Words lie between ASCII white space, and A-Z count as a-z. A text with fewer words has them
    all as its one shingle, and a text without words has none.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    # Blank words after each text keep shingles inside it and fill up those of short texts.
    gap = width - 1
    padded = np.zeros(len(words.starts) + gap * (len(texts) + 1), dtype=np.uint64)
    padded[np.arange(len(words.starts)) + gap * words.owners()] = words.hashes()
    length = len(padded) - gap
    combined = padded[:length].copy()
    for place in range(1, width):
        combined *= _HASH_STEP
        combined += padded[place : place + length]
    counts = np.maximum(words.counts - gap, np.minimum(words.counts, 1))
    owners, places = explode_indices(counts)
    return (
        mix64(combined[sizes_to_offsets(words.counts + gap)[owners] + places]),
        counts,
    )


def iter_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, in ascending order."""
    for part in slices(texts):
        hashes, counts = shingles(texts[part], width)
        for own in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            own.sort()
            yield own[find_run_starts(own)]
