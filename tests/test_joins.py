import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import to_multiset, table, values
from wavetally.operators.filters import parse_waves
from wavetally.operators.joins import (
    common_keys,
    exclude_not_in,
    join_lookup,
    join_salted,
    only_in,
)


def keys(spark, *ids):
    return table(spark, "id bigint", zip(ids))


@pytest.mark.parametrize(
    ("listed", "kept"),
    [([], [0, 1, 1, 2, None]), ([2, 2, 9], [0, 1, 1]), ([9, None], [])],
    ids=[
        "empty list keeps all",
        "null key fails any list",
        "null in the list rejects all",
    ],
)
def test_not_in_follows_three_valued_logic(spark, listed, kept):
    df = keys(spark, 0, 1, 1, 2, None)
    assert values(exclude_not_in(df, keys(spark, *listed), "id", "id"), "id") == kept


def test_not_in_applies_exclusions_per_group(spark):
    schema = "wave string, id bigint"
    df = table(spark, schema, [(wave, key) for wave in "abc" for key in (1, 2, None)])
    exclusions_df = table(spark, schema, [("a", 1), ("b", None)])
    result_df = exclude_not_in(df, exclusions_df, "id", "id", within=["wave"])
    assert to_multiset(result_df) == to_multiset(
        [("a", 2), ("c", 1), ("c", 2), ("c", None)]
    )


def test_only_in_uses_null_safe_equality(spark):
    df = keys(spark, 0, 1, 1, None)
    assert values(only_in(df, keys(spark, None), ["id"]), "id") == [0, 1, 1]
    assert values(only_in(df, keys(spark, 0), ["id"]), "id") == [1, 1, None]


def test_common_keys_and_lookup_join_do_not_match_null_keys(spark):
    left_df = keys(spark, 1, 1, 2, None)
    right_df = keys(spark, 1, None)
    assert values(common_keys(left_df, right_df, ["id"]), "id") == [1]
    assert values(join_lookup(left_df, right_df, ["id"]), "id") == [1, 1]


def test_salted_join_distributes_skewed_key_and_matches_unsalted_join(spark):
    left_df = table(spark, "a bigint, id bigint", enumerate([1] * 200 + [2, 3, None]))
    right_df = table(spark, "b bigint, id bigint", enumerate([1] * 20 + [2, 4, None]))
    joined_df = join_salted(left_df, right_df, ["id"], rows_per_salt=5)

    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "id"))
    assert max(to_multiset(joined_df.select(spark_partition_id())).values()) < 4_000 / 2


def test_parse_waves_ignores_whitespace_blanks_and_duplicates():
    assert parse_waves(" 2, ,1,\t2,") == parse_waves([1, "2"]) == [1, 2]


@pytest.mark.parametrize("waves", ["", " , ", [], "1;2", "1) or (1=1", "-1", "1" * 19])
def test_parse_waves_rejects_empty_and_malformed_input(waves):
    with pytest.raises(ValueError, match="wave"):
        parse_waves(waves)
