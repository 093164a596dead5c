"""Tests for merge, replay and report jobs on small inputs with hand-computed results."""

import math
from datetime import UTC, datetime

import pytest

from reelrank.plans import history
from reelrank.sources.warehouse import Warehouse
from tests.support import make_movie_row, rows, write_tables

JANUARY = 1735689600
FEBRUARY = 1738368000
APRIL = 1743465600


def make_movie_line(mid: int, genres: str) -> str:
    return "^".join(map(str, make_movie_row(mid, mid, genres)[1:]))


def test_merge_keeps_latest_rating_and_prefers_incoming_on_tie(spark, tmp_path):
    stored_ratings = [
        (1, 1, 2.0, 10),
        (1, 2, 2.0, 10),
        (1, 3, 1.0, 10),
        (1, 3, 4.0, 10),
    ]
    stored_ratings += [(1, 4, 3.0, None), (1, 5, math.nan, 9)]
    incoming_lines = ["1,1,5,9", "1,2,5,10", "1,2,0.5,10", "1,4,1,-7", "2,1,3,0"]
    source = write_tables(
        tmp_path, ratings=stored_ratings, rating_lines=enumerate(incoming_lines)
    )
    assert rows(history.ratings_delivery_merge(spark, source)) == [
        (1, 1, 2.0, 10, "stored", 2),
        (1, 2, 0.5, 10, "delivered", 3),
        (1, 3, 4.0, 10, "stored", 2),
        (1, 4, 1.0, -7, "delivered", 2),
        (2, 1, 3.0, 0, "delivered", 1),
    ]


@pytest.mark.parametrize(
    ("job", "files"),
    [
        (history.ratings_delivery_merge, ["ratings"]),
    ],
)
def test_malformed_lines_are_quarantined_once_across_reruns(
    spark, tmp_path, job, files
):
    # These lines are intentionally malformed.
    malformed = {
        "movies": ("1^x", "too_few_fields"),
        "ratings": ("1,2,NaN,4", "bad_score"),
        "tags": ("u,2,x,4", "bad_uid"),
    }
    lines = {f"{name[:-1]}_lines": [(5, line)] for name, (line, _) in malformed.items()}
    source = write_tables(
        tmp_path / "source", movies=[], ratings=[], user_tags=[], **lines
    )
    for _ in range(2):
        job(spark, source, str(tmp_path))
    for name in files:
        quarantine = Warehouse(spark, str(tmp_path)).table(f"rejected_{name}").read()
        assert rows(quarantine.drop("delivery")) == [(name, 5, *malformed[name])]


def test_malformed_recent_entry_is_quarantined_without_shifting_positions(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "source",
        recent_lists=[("uid:1", ["7:4", "8:x", " 9 :1.5"]), ("uid:01", ["x"])],
    )
    assert rows(history.parse_recent_list_ratings(spark, source, str(tmp_path))) == [
        (1, 1, 7, 4.0),
        (1, 3, 9, 1.5),
    ]
    assert rows(
        Warehouse(spark, str(tmp_path)).table(history.REJECTED_ENTRIES).read()
    ) == [(1, 2, "8:x", "bad_score")]


@pytest.fixture
def four_events(tmp_path) -> str:
    """Write source tables with four rating events for user 1, whose history already includes movie 4.

    The user likes movie 1 and dislikes movie 2 on the first day, then rates movies 9 and 3 on the second.
    """
    events = [(1, "1|1|5|0"), (1, "1|2|3|0"), (2, "1|9|4|0"), (2, "1|3|4|0")]
    return write_tables(
        tmp_path,
        rating_messages=[
            (n, datetime(2025, 2, day, tzinfo=UTC), payload)
            for n, (day, payload) in enumerate(events)
        ],
        stored_neighbors=[
            (1, [(2, 0.9), (3, 0.8), (4, 0.95), (5, 0.7)]),
            (2, [(1, 0.9), (3, 0.75)]),
            (3, [(1, 0.8), (2, 0.75)]),
            (4, [(1, 0.95)]),
            (5, [(1, 0.7)]),
        ],
        ratings=[(1, 4, None, None)],
    )


def test_detects_bursts_across_minute_and_hour_boundaries(spark, tmp_path):
    timestamps_by_user = {
        1: range(1700000038, 1700000043),
        2: [
            JANUARY + second
            for second in (-30, -1, 0, 1, 29, 89, 200, 200, 200, 200, 200, 201)
        ],
        3: [JANUARY + second for second in (0, 15, 30, 45, 60)],
        4: [0] * 5,
    }
    ratings = [
        (uid, mid, 3.0, ts)
        for uid, timestamps in timestamps_by_user.items()
        for mid, ts in enumerate(timestamps)
    ]
    ratings += [(5, second % 4, 3.0, JANUARY + second) for second in range(200)]
    bursts = history.rating_bursts(spark, write_tables(tmp_path, ratings=ratings))
    assert rows(bursts) == [(1, 5, 1, 5, 5), (2, 12, 2, 11, 6)]
