import random
from datetime import date, datetime

import numpy as np
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType

from tests.support import at, table
from wavetally.functions import dates, text
from wavetally.functions.values import format_as_text


def evaluate_column_function(spark, column_function, data_type, inputs) -> dict:
    df = table(spark, f"x {data_type}", zip(inputs))
    return dict(df.select("x", column_function(col("x"))).collect())


def generate_random_texts(alphabet: str) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)]


def test_parse_report_date_requires_valid_date_in_exact_format(spark):
    invalid_inputs = [
        "5-9-2025",
        "29-02-2026",
        "2025-09-05",
        "05-09-2025\n",
        "01-01-0000",
        "",
        None,
    ]
    expected = {"05-09-2025": date(2025, 9, 5), "29-02-2024": date(2024, 2, 29)}
    expected |= dict.fromkeys([*invalid_inputs, "05-09-2025 00:00:00"])
    assert (
        evaluate_column_function(spark, dates.parse_report_date, "string", expected)
        == expected
    )


def test_parse_report_time_accepts_dates_and_rejects_invalid_times(spark):
    expected = {"08-03-2026": at("03-08"), "08-03-2026 02:30:59": at("03-08 02:30:59")}
    expected |= dict.fromkeys(
        ["08-03-2026 24:00:00", "08-03-2026 23:59:60", "08-03-2026 2:30:00"]
    )
    assert (
        evaluate_column_function(spark, dates.parse_report_time, "string", expected)
        == expected
    )


def test_timestamp_in_dst_gap_preserves_wall_clock_time(spark):
    timestamp_col = col("moment")
    result_df = table(
        spark, "moment timestamp_ntz", [(at("03-08 02:30:09.5"),)]
    ).select(
        dates.run_stamp(timestamp_col),
        dates.hour_start(timestamp_col),
        dates.format_report_date(dates.previous_day(timestamp_col)),
        dates.seconds_between(timestamp_col, dates.start_of_day(date(2026, 3, 9))),
    )
    assert result_df.first() == (
        "20260308_023009",
        at("03-08 02:00"),
        "07-03-2026",
        77_390.5,
    )


def test_run_stamp_and_previous_day_default_to_current_time(spark):
    run_stamp, yesterday = (
        spark.range(1).select(dates.run_stamp(), dates.previous_day()).first()
    )
    assert (
        datetime.strptime(run_stamp, dates.STRFTIME_RUN_STAMP).date() - yesterday
    ).days == 1


def test_split_id_list_preserves_order_and_duplicates_and_drops_blanks(spark):
    id_lists = generate_random_texts("12,, \t\r\n\N{NO-BREAK SPACE}")
    expected = {
        raw_ids: list(filter(None, map(str.strip, raw_ids.split(","))))
        for raw_ids in id_lists
    }
    assert evaluate_column_function(
        spark, text.split_id_list, "string", [*id_lists, None]
    ) == expected | {None: []}


def test_flatten_text_collapses_only_full_indents(spark):
    expected = {
        "\n\ta\n    b \r\n": "a  b",
        "a" + " " * 8 + "b": "a  b",
        "a   b\tc\rd": "a   b\tc\rd",
        " \n": "",
        None: None,
    }
    assert (
        evaluate_column_function(spark, text.flatten_text, "string", expected)
        == expected
    )


def test_name_matching_is_case_insensitive(spark):
    def matches(name):
        return text.name_matches(
            name, ["ZÁVAŽNOST"], contains=["dalsich"], suffixes=[".XLS"]
        )

    expected = {"závažnost": True, "X_DALSICH": True, "a.xls": True}
    expected |= {"zavaznost": False, "xls": False}
    assert evaluate_column_function(spark, matches, "string", expected) == expected


def test_tuple_text_matches_python_repr(spark):
    special_chars = "".join(
        map(chr, [0, 7, 0x7F, 0x85, 0xA0, 0xAD, 0x2028, 0xE000, 0x1FAE0, 0xE0001])
    )
    texts = [None, *generate_random_texts("ač '\"\\\t\r\n😀" + special_chars)]
    actual = evaluate_column_function(
        spark, lambda value: text.tuple_text(lit(-7), value), "string", texts
    )
    assert actual == {value: repr((-7, value)) for value in texts}
    assert evaluate_column_function(spark, text.tuple_text, "bigint", [5]) == {
        5: "(5,)"
    }


def test_floats_are_formatted_without_scientific_notation(spark):
    numbers = [
        100.0,
        20.5,
        12345678.9,
        -1e15,
        0.0005,
        5e-5,
        -1.25e-300,
        1e16,
        1.5e300,
        1e7,
        0.0,
    ]
    actual = evaluate_column_function(
        spark, lambda value: format_as_text(value, DoubleType()), "double", numbers
    )
    assert actual == {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
