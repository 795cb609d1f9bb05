import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import to_multiset, table, values
from wavetally.operators.diff import diff_cells, diff_rows, diff_tables

KEY_COLUMNS = ["platce_id"]
COMMON_SCHEMA = "PLATCE_ID bigint, CU_REF_NO string, Report_ID int, `Závažnost` int, pocet_dalsich int"
EXPECTED_CHANGES = [
    (2, "CU2", None, "CU_REF_NO", "CU2", "CU9"),
    (2, "CU2", None, "net.state", "on", "On"),
    (3, "CU3", None, "net.state", None, "on"),
    (3, "CU3", None, "old_only", "x", None),
]


@pytest.fixture
def old(spark):
    rows = [
        (1, "CU1", 10, 1, 0, "on", 100, None),
        (2, "CU2", 10, 1, 0, "on", None, None),
        (3, "CU3", 10, 1, 0, None, 5, "x"),
        (4, "CU4", 10, 1, 0, "on", 1, None),
    ]
    return table(
        spark, f"{COMMON_SCHEMA}, `net.state` string, fee bigint, old_only string", rows
    )


@pytest.fixture
def new(spark):
    rows = [
        (1, "CU1", 11, 2, 9, "on", 100.0, "y"),
        (2, "CU9", 11, 2, 9, "On", float("nan"), "y"),
        (3, "CU3", 11, 2, 9, "on", 5.0, "y"),
        (5, "CU5", 11, 2, 9, "on", float("nan"), "y"),
    ]
    return table(
        spark, f"{COMMON_SCHEMA}, `net.state` string, fee double, new_only string", rows
    )


def add_duplicate_row(df, payer, new_key=True):
    duplicate_df = df.filter(col("platce_id") == payer)
    return df.union(
        duplicate_df.withColumn("PLATCE_ID", when(lit(new_key), col("platce_id")))
    )


def test_unmatched_rows_include_non_ignored_columns_of_both_tables(old, new):
    unmatched_df = diff_rows(old, new, KEY_COLUMNS, labels=("a.xlsx", "b.xlsx"))
    assert (
        unmatched_df.columns
        == "platce_id CU_REF_NO net.state fee old_only Zdroj new_only".split()
    )
    assert to_multiset(unmatched_df) == to_multiset(
        [
            (4, "CU4", "on", 1.0, None, "a.xlsx", None),
            (5, "CU5", "on", None, None, "b.xlsx", "y"),
        ]
    )


def test_compares_cells_across_numeric_types_and_missing_columns(old, new):
    assert to_multiset(diff_cells(old, new, KEY_COLUMNS)) == to_multiset(
        EXPECTED_CHANGES
    )


def test_number_differs_from_its_string_representation(old):
    string_fee_df = old.withColumn("fee", col("fee").cast("string"))
    changes_df = diff_cells(old, string_fee_df, KEY_COLUMNS, context=[])
    assert to_multiset(changes_df) == to_multiset(
        [(1, "fee", "100", "100"), (3, "fee", "5", "5"), (4, "fee", "1", "1")]
    )


def test_duplicate_matched_key_is_excluded_as_ambiguous(old, new):
    new = add_duplicate_row(new, 2)
    assert values(diff_tables(old, new, KEY_COLUMNS).ambiguous, "platce_id") == [2]
    assert to_multiset(diff_cells(old, new, KEY_COLUMNS)) == to_multiset(
        EXPECTED_CHANGES[2:]
    )


def test_duplicate_unmatched_key_is_listed_twice(old, new):
    old = add_duplicate_row(old, 4)
    assert diff_tables(old, new, KEY_COLUMNS).ambiguous.isEmpty()
    assert values(diff_rows(old, new, KEY_COLUMNS), "platce_id") == [4, 4, 5]


def test_null_keys_match_each_other_but_are_not_compared(old, new):
    old_with_null, new_with_null = (
        add_duplicate_row(df, 2, new_key=False) for df in (old, new)
    )
    assert values(diff_rows(old_with_null, new, KEY_COLUMNS), "platce_id") == [
        4,
        5,
        None,
    ]
    assert values(
        diff_rows(old_with_null, new_with_null, KEY_COLUMNS), "platce_id"
    ) == [4, 5]
    assert to_multiset(
        diff_cells(old_with_null, new_with_null, KEY_COLUMNS)
    ) == to_multiset(EXPECTED_CHANGES)


def test_diff_of_identical_tables_is_empty(new):
    assert diff_rows(new, new, KEY_COLUMNS).isEmpty()
    assert diff_cells(new, new, KEY_COLUMNS).isEmpty()
    assert diff_cells(
        new.select(*KEY_COLUMNS), new.select(*KEY_COLUMNS), KEY_COLUMNS
    ).isEmpty()


@pytest.mark.parametrize(
    "keys", [KEY_COLUMNS, ["cu_ref_no", "net.state"]], ids=["one key", "two keys"]
)
def test_diff_tables_matches_diff_rows_and_diff_cells(old, new, keys):
    old = add_duplicate_row(add_duplicate_row(old, 4), 2, new_key=False)
    new = add_duplicate_row(new, 1)
    diff = diff_tables(old, new, keys)
    assert diff.one_sided.columns == diff_rows(old, new, keys).columns
    assert to_multiset(diff.one_sided) == to_multiset(diff_rows(old, new, keys))
    assert to_multiset(diff.changes) == to_multiset(diff_cells(old, new, keys))


def test_compares_tables_with_only_key_columns(old, new):
    diff = diff_tables(old.select(*KEY_COLUMNS), new.select(*KEY_COLUMNS), KEY_COLUMNS)
    assert to_multiset(diff.one_sided) == to_multiset([(4, "old"), (5, "new")])
    assert diff.changes.isEmpty()


def test_swapping_inputs_swaps_old_and_new_values(old, new):
    old = old.drop("old_only")
    new = new.drop("new_only")
    swapped_df = diff_cells(new, old, KEY_COLUMNS).select(
        *KEY_COLUMNS, "sloupec", "new_value", "old_value"
    )
    assert to_multiset(swapped_df) == to_multiset(
        diff_cells(old, new, KEY_COLUMNS, context=[])
    )


def test_compares_wide_tables(spark):
    wide_df = spark.range(3).select(
        "id", *(col("id").alias(f"c{i}") for i in range(120))
    )
    input_dfs = wide_df, wide_df.withColumn("c77", lit(1))
    expected = to_multiset([(0, "c77", "0", "1"), (2, "c77", "2", "1")])
    assert to_multiset(diff_cells(*input_dfs, ["id"], context=[])) == expected
    assert to_multiset(diff_tables(*input_dfs, ["id"], context=[]).changes) == expected


def test_rejects_missing_key_column_or_mismatched_key_type(old, new):
    with pytest.raises(ValueError, match="new table has no key"):
        diff_rows(old, new.drop("platce_id"), KEY_COLUMNS)
    with pytest.raises(ValueError, match="bigint in the old table but string"):
        diff_cells(old, new.withColumn("platce_id", lit("1")), KEY_COLUMNS)
