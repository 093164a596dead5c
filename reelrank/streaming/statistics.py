"""Streaming aggregations over rating events.

Running totals are held in Spark's aggregation state, stored off-heap in RocksDB unless the session
configures another state store. There is no watermark, because ratings must be counted however late
they arrive. Micro-batches carry cumulative totals rather than deltas, so replays are idempotent.
"""

import math
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    posexplode,
    struct,
    unix_seconds,
)

from reelrank.functions.dates import is_valid_time, utc_day
from reelrank.operators import statistics
from reelrank.operators.lookups import Lookup
from reelrank.operators.ranking import (
    flatten,
    collect_sorted,
    get_latest_records,
    rank_top_n,
)
from reelrank.operators.records import RATING_MESSAGE
from reelrank.operators.statistics import TOP_MOVIES, TOTALS
from reelrank.session import cached
from reelrank.sources.schemas import MOVIES, RATINGS
from reelrank.sources.table import BatchId
from reelrank.streaming.resident import Resident
from reelrank.streaming.runner import CATCH_UP, StreamJob, StreamOptions

MOVIE_STATISTICS = "live_movie_statistics"
GENRE_LISTS = "live_genre_lists"
DAILY_CHARTS = "daily_charts"
POPULAR_MOVIES = "popular_movies"

# A frequent-items sketch tracking n items has a count error of at most (this factor / n) * stream length.
SKETCH_ERROR_FACTOR = 3.5


class MovieTotals:
    """Per-movie totals combining streamed ratings with a baseline of the ratings stored at first startup."""

    def __init__(self, job: StreamJob, name: str):
        baseline = statistics.compute_totals(
            job.source.read(RATINGS), "mid"
        ).selectExpr("*", "0L AS n_live")
        self._stored = job.output.table(f"{name}_start").create(baseline).read()
        self._changed = job.output.table(name).create(self._stored, key=["mid"])
        self.stream = statistics.compute_totals(
            RATING_MESSAGE.read(job.messages()), "mid"
        )

    def update(self, live_totals: DataFrame) -> None:
        """Upsert the movies whose totals in ``stream`` have changed."""
        baseline = self._stored.select("mid", struct(*TOTALS).alias("stored"))
        sum_exprs = [
            f"{column} + ifnull(stored.{column}, 0) AS {column}" for column in TOTALS
        ]
        self._changed.upsert(
            live_totals.join(baseline, "mid", "left").selectExpr(
                "mid", *sum_exprs, "n_ratings AS n_live"
            )
        )

    def read(self) -> DataFrame:
        return self._changed.read()


def stream_movie_statistics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update each movie's rating count and average score as live ratings arrive."""
    job = StreamJob(spark, source, output, options)
    totals = MovieTotals(job, MOVIE_STATISTICS)
    job.on_batches(
        MOVIE_STATISTICS, totals.stream, lambda batch_df, _: totals.update(batch_df)
    ).awaitTermination()
    return totals.read().select(
        "mid", "n_ratings", "n_live", statistics.mean_score().alias("avg_score")
    )


def stream_genre_top_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
    length: int = TOP_MOVIES,
) -> DataFrame:
    """Maintain the top-rated movies for each genre.

    When an average drops, any other movie may enter the top N, so each batch fully re-ranks the affected genres.
    """
    job = StreamJob(spark, source, output, options)
    totals = MovieTotals(job, f"{GENRE_LISTS}_totals")
    table = job.output.table(GENRE_LISTS)
    genre_cache = Resident(
        job,
        MOVIES,
        lambda warehouse: Lookup(
            statistics.extract_movie_genres(warehouse.read(MOVIES)), "mid"
        ),
    )

    def build_rankings(movie_genres: DataFrame) -> DataFrame:
        return statistics.build_genre_lists(
            movie_genres, statistics.compute_average_scores(totals.read()), length
        )

    def upsert_rankings(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df):
            totals.update(batch_df)
            genre_lookup = genre_cache.current()
            affected_genres = [
                row.genre
                for row in genre_lookup.added_to(batch_df)
                .select("genre")
                .distinct()
                .collect()
            ]
        table.upsert(
            build_rankings(
                genre_lookup.table.filter(col("genre").isin(affected_genres))
            )
        )

    with closing(genre_cache):
        if not table.holds(catalog_version := job.holder(MOVIES).edition(MOVIES.name)):
            table.replace(
                build_rankings(genre_cache.current().table),
                key=["genre"],
                origin=catalog_version,
            )
        job.on_batches(GENRE_LISTS, totals.stream, upsert_rankings).awaitTermination()
    return flatten(table.read())


def stream_daily_top_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
    length: int = TOP_MOVIES,
) -> DataFrame:
    """Maintain a ranking of the most-rated movies per event date, updating it as late ratings arrive.

    Counts only increase, so the only candidates are a day's previous top N and the movies whose counts changed.
    """
    job = StreamJob(spark, source, output, options)
    events = RATING_MESSAGE.read(job.messages()).filter(is_valid_time("ts"))
    daily_counts = events.groupBy(utc_day("ts").alias("event_day"), "mid").agg(
        count("*").alias("n_ratings"),
        avg("score").alias("avg_score"),
        count_if(utc_day(unix_seconds("received_at")) > utc_day("ts")).alias("n_late"),
    )
    entry_schema = daily_counts.drop("event_day").schema
    schema = f"event_day date, chart array<{entry_schema.simpleString()}>"
    table = job.output.table(DAILY_CHARTS).create(schema, key=["event_day"])

    def upsert_rankings(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df):
            affected_rankings = table.read().join(
                batch_df.select("event_day").distinct(), "event_day"
            )
            entries = affected_rankings.select(
                "event_day", inline("chart")
            ).unionByName(batch_df)
            candidates = get_latest_records(entries, ["event_day", "mid"], "n_ratings")
            top_movies = rank_top_n(
                candidates, ["event_day"], [desc("n_ratings"), "mid"], length
            )
            table.upsert(
                top_movies.groupBy("event_day").agg(
                    collect_sorted("pos", *entry_schema.names).alias("chart")
                )
            )

    job.on_batches(DAILY_CHARTS, daily_counts, upsert_rankings).awaitTermination()
    entries = table.read().select(
        "event_day", posexplode("chart").alias("index", "entry")
    )
    return entries.selectExpr("event_day", "index + 1 AS pos", "entry.*")


def approx_popular_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
    min_share: float = 0.0015,
    max_error: float = 0.0004,
) -> DataFrame:
    """Estimate which movies have at least ``min_share`` of all live ratings, using bounded memory.

    The state is a single frequent-items sketch whose count error is at most ``max_error`` times the event count.
    """
    job = StreamJob(spark, source, output, options)
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(math.ceil(SKETCH_ERROR_FACTOR / max_error), top_k)
    summary = RATING_MESSAGE.read(job.messages()).selectExpr(
        f"approx_top_k(mid, {top_k}, {max_items_tracked}) AS leaders",
        "count(*) AS n_events",
    )
    table = job.output.table(POPULAR_MOVIES).create(
        "mid bigint, est_ratings bigint, n_events bigint"
    )

    def publish_popular_movies(batch_df: DataFrame, _: BatchId) -> None:
        top_movies = batch_df.selectExpr(
            "inline(leaders) AS (mid, est_ratings)", "n_events"
        )
        table.replace(
            top_movies.filter(col("est_ratings") >= col("n_events") * min_share)
        )

    job.on_batches(POPULAR_MOVIES, summary, publish_popular_movies).awaitTermination()
    return table.read()
