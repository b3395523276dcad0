"""Edge-case tests for the column expressions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit

from starkiln.functions import cleaning, means, times
from tests.support.tables import parse_timestamp, make_dataframe

CLEANING_CASES = {
    cleaning.flag: {
        "True": True,
        " YES\t": True,
        "1": True,
        "2": False,
        "on": False,
        "": False,
        None: False,
    },
    cleaning.nullable_flag: {
        "y": True,
        "No\n": False,
        "0": False,
        "None": None,
        "3": None,
        "\xa0no": None,
        None: None,
    },
    cleaning.wifi_term: {
        "u'free'": "free",
        "'no'": "no",
        " Paid": " Paid",
        "None": "None",
        "u'a'b'": "",
        "'no'\n": "",
        None: "undefined",
    },
    cleaning.price_level: {
        "1": 1,
        " 4 ": 4,
        "0": None,
        "5": None,
        "2.0": None,
        "\t2": None,
        None: None,
    },
    cleaning.category_names: {
        "Bars,Bars": ["Bars"],
        "Bars, Bars,": ["Bars", " Bars", ""],
        "": [""],
        None: None,
    },
    cleaning.letters_only: {
        "Très bon, 5/5!": "Tr s bon      ",
        "a😀b\nc": "a b c",
        "": "",
        None: None,
    },
    cleaning.words: {" Don t  GO ": ["don", "t", "go"], "  ": []},
    times.opening_span: {
        "9:0-17:30": (540, 1050),
        "18:00-2:0": (1080, 1560),
        "0:0-0:0": (0, 1440),
        **dict.fromkeys(
            ["24:0-1:0", "9:60-10:0", "9:0-17:0\n", "009:0-17:0", "closed", "", None]
        ),
    },
    times.checkin_time: {
        " 2020-02-29 23:59:59": parse_timestamp("2020-02-29 23:59:59"),
        **dict.fromkeys(
            [
                "2021-02-29 10:00:00",
                "2021-03-01 10:00:60",
                "2021-3-1 10:00:00",
                "2021-03-01T10:00:00",
                "",
            ]
        ),
    },
}


@pytest.mark.parametrize("rule", CLEANING_CASES, ids=lambda rule: rule.__name__)
def test_cleaning_rule_handles_edge_cases(spark, rule):
    df = make_dataframe(spark, "text string", [[text] for text in CLEANING_CASES[rule]])
    assert dict(df.select("text", rule(col("text"))).collect()) == CLEANING_CASES[rule]


def test_shorter_than_counts_code_points_not_bytes(spark):
    df = make_dataframe(spark, "text string", [["😀😀"], ["abc"], [""], [None]])
    assert [
        row[0] for row in df.select(cleaning.shorter_than("text", 3)).collect()
    ] == [True, False, True, None]


def test_sunday_hours_wrap_into_monday_with_exclusive_end(spark):
    weekly_hours = array(
        *(
            times.opening_span(lit(hours))
            for hours in ["9:0-10:0", *["junk"] * 5, "22:0-2:0"]
        )
    )
    expected = {
        parse_timestamp("2024-01-07 21:59:59"): False,
        parse_timestamp("2024-01-07 22:00:00"): True,
        parse_timestamp("2024-01-08 01:59:59"): True,
        parse_timestamp("2024-01-08 02:00:00"): False,
        parse_timestamp("2024-01-08 09:30:00"): True,
        parse_timestamp("2024-01-09 09:30:00"): False,
    }
    timestamps_df = make_dataframe(
        spark, "time timestamp_ntz", [[timestamp] for timestamp in expected]
    )
    assert (
        dict(
            timestamps_df.select(
                "time", times.is_open_at(weekly_hours, col("time"))
            ).collect()
        )
        == expected
    )


def test_exact_mean_rounds_half_up(spark):
    ratings_df = make_dataframe(spark, "rating double", [[1.2], [1.9]])
    exact_mean, float_mean = ratings_df.agg(
        F.round(means.mean_of_stored("rating"), 1), F.round(avg("rating"), 1)
    ).first()
    assert (exact_mean, float_mean) == (1.6, 1.5)


def test_weighted_mean_skips_nulls_and_handles_extreme_values(spark):
    df = make_dataframe(
        spark,
        "key int, value double, weight long",
        [(1, 1e-7, 3), (1, None, 9), (2, 1e300, 2), (3, None, 1)],
    )
    actual_df = df.groupBy("key").agg(means.weighted_mean(col("value"), col("weight")))
    assert dict(actual_df.collect()) == {
        1: pytest.approx(1e-7),
        2: pytest.approx(1e300),
        3: None,
    }
