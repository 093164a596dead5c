"""Jobs that maintain the rating history and the lookup tables derived from it for the live jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import recents
from reelrank.operators.audits import detect_rating_bursts, run_quality_checks
from reelrank.operators.ratings import (
    get_latest_ratings,
    compute_rating_upserts,
    collect_rated_sets,
    filter_finite_scores,
)
from reelrank.operators.records import RECENT_ENTRY
from reelrank.plans.delivery import RATING_FILE
from reelrank.sources.lines import delivery_batch
from reelrank.sources.schemas import (
    MOVIES,
    RATED_SETS,
    RATINGS,
    RECENT_LISTS,
    USER_TAGS,
)
from reelrank.sources.table import cluster_for_lookup
from reelrank.sources.warehouse import Warehouse

CURRENT_RATINGS = "current_ratings"
REJECTED_ENTRIES = "rejected_entries"


def audit_stored_data(spark: SparkSession, source: str) -> DataFrame:
    """Count data quality issues in the stored catalog, ratings and tags that distort statistics and training."""
    warehouse = Warehouse(spark, source)
    return run_quality_checks(
        warehouse.read(MOVIES), warehouse.read(RATINGS), warehouse.read(USER_TAGS)
    )


def rating_bursts(
    spark: SparkSession, source: str, *, min_movies: int = 5
) -> DataFrame:
    """Find users with bot-like rating bursts and count their ratings within those bursts."""
    return detect_rating_bursts(Warehouse(spark, source).read(RATINGS), min_movies)


def ratings_delivery_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    delivery: str | None = None
) -> DataFrame:
    """Upsert a delivered ratings file into the table holding the latest rating per user and movie.

    If the table does not exist, it is initialized from the stored ratings. The merge is
    idempotent: each delivery is applied only once.
    """
    source_warehouse = Warehouse(spark, source)
    output_warehouse = Warehouse(spark, output)
    initial_ratings = get_latest_ratings(
        filter_finite_scores(source_warehouse.read(RATINGS)), "score"
    )
    initial_ratings = initial_ratings.selectExpr(
        "uid", "mid", "score", "ts", "'stored' AS origin", "n_versions"
    )
    target_table = output_warehouse.table(CURRENT_RATINGS).create(
        initial_ratings, key=["uid", "mid"]
    )

    lines = RATING_FILE.lines(source_warehouse)
    batch = delivery_batch(delivery, lines)
    with RATING_FILE.admitted(lines, output_warehouse, batch) as incoming_ratings:
        target_table.upsert(
            compute_rating_upserts(target_table.read(), incoming_ratings), batch
        )
    return target_table.read()


def publish_rated_sets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each user's set of rated movies, clustered for lookup by user.

    Live jobs load these sets instead of the ratings as long as the ratings table is unchanged.
    """
    source_warehouse = Warehouse(spark, source)
    target_table = Warehouse(spark, output).table(RATED_SETS.name)
    source_version = source_warehouse.edition(RATINGS.name)
    return target_table.replace(
        cluster_for_lookup(collect_rated_sets(source_warehouse.read(RATINGS)), "uid"),
        origin=source_version,
    ).read()


def parse_recent_list_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = recents.RECENT_RATINGS
) -> DataFrame:
    """Parse the key-value lists of recent ratings into typed rows, and quarantine malformed entries."""
    entries = recents.parse_entries(
        recents.extract_user_lists(Warehouse(spark, source).read(RECENT_LISTS), count)
    )
    Warehouse(spark, output).publish(REJECTED_ENTRIES, RECENT_ENTRY.rejected(entries))
    return RECENT_ENTRY.accepted(entries)


def rebuild_recent_lists(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = recents.RECENT_RATINGS
) -> DataFrame:
    """Rebuild the key-value lists of recent ratings from the history to restore the store after data loss.

    Returns the entries parsed back from the published lists.
    """
    recent_ratings = recents.recents_from_history(
        Warehouse(spark, source).read(RATINGS), count
    )
    published_lists = Warehouse(spark, output).publish(
        RECENT_LISTS.name, recents.to_key_value_lists(recent_ratings)
    )
    restored = recents.parse_stored_recents(
        recents.extract_user_lists(published_lists, count)
    )
    return restored.select(
        "uid", "pos", recents.list_key("uid").alias("list_key"), "mid", "score"
    )
