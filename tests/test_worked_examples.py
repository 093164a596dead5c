"""Small hand-computed test cases for the rules shared by the SQL queries and the jobs."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest

from reelrank.functions.dates import register_year_month, year_month
from reelrank.functions.numbers import nine_decimals
from reelrank.functions.text import decimal, genre_terms, integer
from reelrank.functions.vectors import round_scores
from reelrank.operators.records import MOVIE_LINE, RATING_LINE, TAG_LINE, logged_message
from reelrank.session import create_local_df
from tests.support import make_movie_row, rows

NOW = datetime(2025, 2, 1, tzinfo=UTC)


@pytest.fixture
def apply(spark):
    """Apply a column function to the keys of a dictionary of examples."""

    def evaluate(column_fn, examples: dict, data_type: str = "string") -> dict:
        df = create_local_df(
            spark, [(value,) for value in examples], f"value {data_type}"
        )
        return dict(
            zip(
                examples,
                (row[0] for row in df.select(column_fn(df["value"])).collect()),
            )
        )

    return evaluate


def test_parses_integers(apply):
    examples = {"+7": 7, "007": 7, "-9223372036854775808": -(2**63)}
    examples |= dict.fromkeys(
        ["9223372036854775808", " 7", "7\n", "7.0", "\u0667", "", "-", None]
    )
    assert apply(integer, examples) == examples


def test_parses_decimals(apply):
    examples = {"4": 4.0, ".5": 0.5, "4.": 4.0, "45e-1": 4.5, "\x00 -1.0\t": -1.0}
    examples |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "4d", "0x1p2", ".", "", "\xa04", None]
    )
    assert apply(decimal, examples) == examples


def test_score_rounding_matches_in_spark_and_numpy(apply):
    examples = {
        3.5000000005: 3.500000001,
        -3.5000000005: -3.500000001,
        0.6000000004: 0.6,
        -1e-12: 0.0,
        1e20: 1e20,
    }
    assert apply(nine_decimals, examples, "double") == examples
    assert round_scores(np.array(list(examples))).tolist() == list(examples.values())


def test_tokenizes_genres(apply):
    examples = {
        "Sci-Fi|TV Movie": ["sci-fi", "tv", "movie"],
        "|a||b| ": ["", "a", "", "b"],
    }
    examples |= {"|": [], "": [""], None: [""]}
    assert apply(genre_terms, examples) == examples


def test_year_month_matches_in_python_and_sql(spark, apply):
    examples = {1700000000: 202311, 0: 197001, 1735689599: 202412, 253402300799: 999912}
    examples |= dict.fromkeys([-1, 253402300800, 2**63 - 1, None])
    assert apply(year_month, examples, "bigint") == examples
    register_year_month(spark)
    timestamps = create_local_df(spark, [(ts,) for ts in examples], "ts bigint")
    assert dict(timestamps.selectExpr("ts", "year_month(ts)").collect()) == examples


def test_extracts_messages_from_log_records(apply):
    # Synthetic log records, some intentionally malformed.
    examples = {
        b"x MOVIE_RATING_PREFIX:1|2|3.5|9 ": "1|2|3.5|9",
        b"MOVIE_RATING_PREFIX:a MOVIE_RATING_PREFIX:b": "a",
        b"\xfeMOVIE_RATING_PREFIX:a\nb\xff": "a\nb\ufffd",
        b"MOVIE_RATING_PREFIX:": "",
        b"movie_rating_prefix:a": None,
    }
    assert apply(logged_message, examples, "binary") == examples


@pytest.mark.parametrize(
    ("record_format", "examples"),
    [
        (
            MOVIE_LINE,
            {"1^^^^^^^^^": None, "1^a^b^c": "too_few_fields", "x^^^^^^^^^": "bad_mid"},
        ),
        (
            RATING_LINE,
            {
                "1,2,3,4,x": None,
                "": "too_few_fields",
                "u,m,s,t": "bad_uid",
                "1,2,,": "bad_score",
            },
        ),
        (TAG_LINE, {"1,2,,4": None, "1,2,a,5,4": None, '1,2,"a,b",4': "bad_ts"}),
    ],
)
def test_rejection_reason_is_first_validation_error(spark, record_format, examples):
    lines = create_local_df(spark, [(line,) for line in examples], "line string")
    assert (
        dict(record_format.parse(lines).select("line", "reason").collect()) == examples
    )
