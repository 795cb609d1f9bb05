"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key text_hash listed_id count doc label score predicted first number place shard SLOT "
    "n_shingles component_id region weight item item_id seed hashes tokens value_0 votes keep "
    "fingerprint path value matches host shape page rule cell probability sampled id repeat"
).split()

_ASCII_TO_LOWER = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def generate_words(seed, num_words: int) -> list[str]:
    """Generate seeded random words. Short words repeat more often than long ones."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def join_words(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: list[str], positions: Iterable[int], prefix: str = "other"
) -> list[str]:
    positions = set(positions)
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_docs_from_rows(spark, enumerate(texts))


def create_docs_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    duplicate_row = (7, join_words(generate_words("twice", 30)), "en", "a", 1)
    return [
        (None, None, None, None, None),
        (None, join_words(generate_words("nameless", 30)), "en", "a", 1),
        (1, None, "en", None, None),
        (2, "", None, "a", 0),
        (3, " \t\r\n", "de", "b", 4),
        (4, "Žluťoučký 😀\u00a0kůň\0", "cs", "b", 1),
        (5, join_words(generate_words("long", 60_000)), "en", "a", 1),
        (6, "x" * 200_000, "en", "b", 1),
        duplicate_row,
        duplicate_row,
        (8, "one text", "en", "a", 1),
        (8, "another text under the same id", "en", "a", 1),
        (-(1 << 63), "the lowest id", "en", "a", 1),
        ((1 << 63) - 1, "the lowest id", "en", "a", 1),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def create_edge_case_docs(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(create_docs_from_rows(spark, make_edge_case_rows()))


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_TO_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(left_text: str | None, right_text: str | None) -> float:
    left = shingle_set(left_text)
    right = shingle_set(right_text)
    return len(left & right) / len(left | right)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
