"""Each user's most recent ratings, newest first."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    dense_rank,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    posexplode,
    substr,
    transform,
    when,
)

from reelrank.operators.ranking import collect_sorted, rank_top_n
from reelrank.operators.ratings import filter_finite_scores
from reelrank.operators.records import RECENT_ENTRY

RECENT_RATINGS = 20

# The key-value store holds each user's list as ``MID:SCORE`` strings, keyed by this prefix plus the user ID.
KEY_PREFIX = "uid:"


def list_key(uid: Column | str) -> Column:
    return concat(lit(KEY_PREFIX), uid)


def extract_user_lists(
    stored_lists: DataFrame, limit: int = RECENT_RATINGS
) -> DataFrame:
    """Return ``(uid, entries)`` with the first ``limit`` entries of each list stored under a canonical user key."""
    uid = substr("list_key", lit(len(KEY_PREFIX) + 1)).try_cast("bigint")
    user_lists = stored_lists.withColumn("uid", uid).filter(
        col("list_key") == list_key("uid")
    )
    return user_lists.select("uid", F.slice("entries", 1, limit).alias("entries"))


def parse_entries(user_lists: DataFrame) -> DataFrame:
    """Parse the output of ``extract_user_lists`` into one row per entry, including malformed entries."""
    entries = user_lists.select("uid", posexplode("entries").alias("index", "entry"))
    return RECENT_ENTRY.parse(entries.selectExpr("uid", "index + 1 AS pos", "entry"))


def parse_stored_recents(user_lists: DataFrame) -> DataFrame:
    """Parse the output of ``extract_user_lists`` into ``(uid, pos, mid, score)``.

    Malformed entries are dropped, leaving gaps in ``pos``.
    """
    return RECENT_ENTRY.accepted(parse_entries(user_lists))


def recents_from_history(ratings: DataFrame, limit: int = RECENT_RATINGS) -> DataFrame:
    """Return each user's latest ratings as ``(uid, pos, mid, score)``, newest first.

    Ties are broken by movie ID ascending, then score descending.
    """
    order_by = [desc_nulls_last("ts"), "mid", desc("score")]
    return rank_top_n(filter_finite_scores(ratings), ["uid"], order_by, limit).select(
        "uid", "pos", "mid", "score"
    )


def prepend_events(
    recents: DataFrame, events: DataFrame, limit: int = RECENT_RATINGS
) -> DataFrame:
    """Prepend events to each user's recent ratings and return ``(uid, pos, mid, score, msg_offset)``.

    Entries are identified and ordered by stream offset, so out-of-order and replayed batches are safe.
    """
    entries = recents.unionByName(
        events.select("uid", "mid", "score", "msg_offset"), allowMissingColumns=True
    )
    entries = entries.withColumn("pos", when(isnull("msg_offset"), col("pos")))
    rank = dense_rank().over(
        Window.partitionBy("uid").orderBy(desc_nulls_last("msg_offset"), "pos")
    )
    return entries.withColumn("pos", rank).filter(f"pos <= {limit}").distinct()


def collect_recents(recents: DataFrame) -> DataFrame:
    """Return ``(uid, recents)`` with one struct array per user, sorted by ``pos`` and holding the other columns."""
    fields = [column for column in recents.columns if column not in ("uid", "pos")]
    return recents.groupBy("uid").agg(collect_sorted("pos", *fields).alias("recents"))


def explode_recents(user_lists: DataFrame) -> DataFrame:
    """Explode ``recents`` into one row per entry; the inverse of ``collect_recents``."""
    entries = user_lists.select("uid", posexplode("recents").alias("index", "entry"))
    return entries.selectExpr("uid", "index + 1 AS pos", "entry.*")


def to_key_value_lists(recents: DataFrame) -> DataFrame:
    """Serialize recent ratings as ``(list_key, entries)`` for the key-value store."""
    serialized = transform(
        "recents",
        lambda entry: concat_ws(RECENT_ENTRY.separator, entry.mid, entry.score),
    )
    return collect_recents(recents).select(
        list_key("uid").alias("list_key"), serialized.alias("entries")
    )
