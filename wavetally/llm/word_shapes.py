"""What the words of a text look like, whatever its language. For use inside tasks."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wavetally.llm.ftrl import Features, hash_to_feature_index
from wavetally.llm.words import Words, combine_hashes

# Each is a share of a text's words.
METRICS = (
    "with_symbols",
    "without_letters",
    "shouted",
    "overpunctuated",
    "irregular",
    "stuttered",
    "in_repeated_pairs",
    "commonest_again",
)

_LOWER, _UPPER, _BEYOND_ASCII, _DIGIT, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(6)
)
_LETTER = _LOWER | _UPPER | _BEYOND_ASCII
_MARK = _PUNCTUATION | _SYMBOL


def _build_byte_classes() -> np.ndarray:
    kinds = np.repeat(np.array([_SYMBOL, _BEYOND_ASCII], dtype=np.uint8), 128)
    for kind, characters in (
        (0, string.whitespace),
        (_LOWER, string.ascii_lowercase),
        (_UPPER, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_PUNCTUATION, ".,;:!?'\"()-"),
    ):
        kinds[list(characters.encode())] = kind
    return kinds


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class ShapedWords:
    """The words of several texts, with the kinds of character in them and at their ends."""

    counts: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray
    is_first: np.ndarray
    anywhere: np.ndarray
    at_start: np.ndarray
    at_end: np.ndarray
    before_end: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "ShapedWords":
        """The words between white space."""
        words = Words.between_spaces(texts)
        kinds = _BYTE_CLASSES.take(words.data)
        owners = words.owners()
        ends = words.starts + words.lengths
        return cls(
            words.counts,
            owners,
            words.hashes(),
            np.diff(owners, prepend=-1) > 0,
            np.bitwise_or.reduceat(kinds, words.starts),
            kinds[words.starts],
            kinds[ends - 1],
            kinds[ends - 2],
        )

    def shapes(self) -> np.ndarray:
        """A number for each word's look, and for whether it repeats the word before it."""
        shapes = self._stuttered().astype(np.uint64)
        for kinds in (
            self.anywhere,
            self.at_start,
            self.at_end,
            self.before_end & _MARK,
        ):
            shapes = shapes << np.uint64(8) | kinds
        return shapes

    def measures(self) -> dict[str, np.ndarray]:
        """Each of `MEASURES` for each text; NaN for a text without words."""
        flags = {
            "with_symbols": self.anywhere & _SYMBOL > 0,
            "without_letters": self.anywhere & _LETTER == 0,
            "shouted": (self.anywhere & (_LOWER | _UPPER) == _UPPER)
            & (self.before_end > 0),
            "overpunctuated": (self.at_end & _MARK > 0) & (self.before_end & _MARK > 0),
        }
        flags["irregular"] = np.logical_or.reduce(list(flags.values()))
        flags["stuttered"] = self._stuttered()
        totals = {
            name: self._per_text(self.owners[flag]) for name, flag in flags.items()
        }

        pairs = combine_hashes(
            self.hashes, np.where(self.is_first, 0, np.roll(self.hashes, 1))
        )
        distinct_pairs = Features.counted(self.owners, hash_to_feature_index(pairs))
        totals["in_repeated_pairs"] = self.counts - self._per_text(
            distinct_pairs.owners
        )
        distinct = Features.counted(self.owners, hash_to_feature_index(self.hashes))
        totals["commonest_again"] = np.zeros_like(self.counts)
        np.maximum.at(totals["commonest_again"], distinct.owners, distinct.values - 1)

        words = np.where(self.counts > 0, self.counts, np.nan)
        return {name: totals[name] / words for name in METRICS}

    def _stuttered(self) -> np.ndarray:
        return (self.hashes == np.roll(self.hashes, 1)) & ~self.is_first

    def _per_text(self, owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=len(self.counts))
