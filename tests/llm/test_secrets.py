"""All credentials in this module are synthetic test data."""

import random
import string

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    generate_words,
    create_docs_from_rows,
    uses_python_udf,
    join_words,
)
from tests.support import to_multiset, table, values
from wavetally.llm import secrets

FINDING_SCHEMA = (
    "path string, value string, before string, after string, is_secret boolean"
)
FAKE_API_KEY = "q7Zk2Lw9Xv4Rt8Bn3Mc6Hj1P"


def findings(seed: int, num_keys: int) -> list[tuple]:
    """Generate labelled findings where each false positive differs from a secret in one field."""
    rng, rows = random.Random(seed), []
    for _ in range(num_keys):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        identifier = "".join(
            map(str.title, rng.choices(["table", "reader", "window", "count"], k=5))
        )
        rows += [
            ("app/main.py", key, "token = ", "", True),
            ("app/main.py", key, "with ", " then", True),
            ("tests/main.py", key, "token = ", "", False),
            ("app/main.py", key, "checksum ", "", False),
            ("app/main.py", identifier, "token = ", "", False),
            ("app/main.py", key[:6], "token = ", "", False),
        ]
    return rows


@pytest.fixture(scope="module")
def dictionary(spark):
    return secrets.build_dictionary(
        create_docs_from_texts(spark, ["Table reader, window count. " * 2, "rare"]), 4
    )


@pytest.fixture(scope="module")
def model(spark, dictionary):
    return secrets.fit_secret_model(
        table(spark, FINDING_SCHEMA, findings(1, 80)), dictionary
    )


def test_finds_candidates_with_correct_offsets(spark):
    text = f'😀 PASSWORD = "hunter2!" incomprehensibilities {FAKE_API_KEY}== x={FAKE_API_KEY}, pwd: abc, a: abcdefg'
    candidates = (
        secrets.find_candidates(create_docs_from_texts(spark, [text]), lit("a"))
        .orderBy("start")
        .collect()
    )
    assert [row.value for row in candidates] == [
        "hunter2!",
        f"{FAKE_API_KEY}==",
        FAKE_API_KEY,
    ]
    assert all(text.startswith(row.value, row.start) for row in candidates)
    assert (candidates[0].before, candidates[2].after) == (
        '😀 PASSWORD = "',
        ", pwd: abc, a: abcdefg",
    )


def test_extracted_features_match_expected_values(spark, dictionary):
    rows = [
        ("a/tests/b", "tableReader9rare", "my_api_key: ", None, None),
        (None, "aaaa", None, "fake"),
    ]
    first, second = (
        secrets.extract_features(table(spark, FINDING_SCHEMA, rows), dictionary)
        .orderBy(desc("length"))
        .collect()
    )
    assert (first.length, first.transitions, first.dictionary_coverage) == (
        16,
        4 / 16,
        11 / 16,
    )
    assert (first.in_test_path, first.after_credential_word, first.is_hexadecimal) == (
        1,
        1,
        0,
    )
    assert (
        second.transitions,
        second.dictionary_coverage,
        second.before_placeholder_word,
    ) == (0, 0, 1)


def test_classifies_held_out_findings_accurately(spark, model):
    held_out_df = table(spark, FINDING_SCHEMA, findings(2, 50)).withColumnRenamed(
        "is_secret", "truth"
    )
    predictions_df = secrets.classify_findings(held_out_df, model)
    assert predictions_df.filter("is_secret = truth").count() >= 0.98 * 300


def test_scan_distinguishes_secrets_from_false_positives(spark, model):
    long_text = join_words(generate_words(1, 50_000), ["token =", FAKE_API_KEY])
    rows = [
        (1, long_text, None, "app/main.py"),
        (2, f"checksum {FAKE_API_KEY}", None, "app/main.py"),
        *[(3, f"token = {FAKE_API_KEY}", None, "tests/main.py")] * 2,
        (None, f"token = {FAKE_API_KEY}", None, None),
    ]
    findings_df = secrets.scan_secrets(
        create_docs_from_rows(spark, rows), col("source"), model
    )
    assert to_multiset(
        findings_df.select("doc_id", "start", "length", "is_secret")
    ) == to_multiset(
        [
            (1, len(long_text) - 24, 24, True),
            (2, 9, 24, False),
            (3, 8, 24, False),
            (None, 8, 24, True),
        ]
    )
    assert FAKE_API_KEY not in str(findings_df.collect())
    assert not uses_python_udf(findings_df)


def test_edge_cases_have_no_candidates_and_long_candidate_is_not_truncated(
    spark, model
):
    for docs_df in (create_edge_case_docs(spark), create_docs_from_texts(spark, [])):
        assert secrets.scan_secrets(docs_df, col("source"), model).isEmpty()
    findings_df = secrets.scan_secrets(
        create_docs_from_texts(spark, [FAKE_API_KEY * 5_000]), col("source"), model
    )
    assert values(findings_df, "length") == [120_000]


@pytest.mark.parametrize(
    ("verdict", "kept"), [(None, True), (True, True), (False, False)]
)
def test_single_class_labels_yield_constant_prediction(
    spark, dictionary, verdict, kept
):
    labelled_df = table(
        spark,
        FINDING_SCHEMA,
        [(None, FAKE_API_KEY, None, None, verdict), ("a", "", "", "", not kept)],
    )
    model = secrets.fit_secret_model(labelled_df, dictionary)
    assert values(
        secrets.scan_secrets(
            create_docs_from_texts(spark, [FAKE_API_KEY]), lit(""), model
        ),
        "is_secret",
    ) == [kept]
