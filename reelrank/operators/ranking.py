"""Rank rows within groups, and convert between ranked rows and sorted lists."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    inline,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from reelrank.functions.numbers import nine_decimals
from reelrank.operators.skew import numbered, skew_join

# Unbounded lists are paginated into rows of at most this many entries.
PAGE_ENTRIES = 100_000
# Maximum list size to sort in a single task.
MAX_TASK_ENTRIES = 1_000_000


def score_desc_order(item_col: str = "mid") -> list[Column]:
    """Return the sort order of all computed lists: score descending at nine decimal places, then ID ascending."""
    return [desc(nine_decimals("score")), asc(item_col)]


def sort_entries(
    entries: Column, comparable: Callable[[Column], Column] = nine_decimals
) -> Column:
    """Sort an array of ``(mid, score)`` structs by ``comparable(score)`` descending, then ``mid`` ascending."""
    keyed_entries = transform(
        entries, lambda entry: struct(-comparable(entry["score"]), entry.alias("entry"))
    )
    return sort_array(keyed_entries)["entry"]


def rank_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None = None,
) -> DataFrame:
    """Add ``pos``, the 1-based rank within each group, and keep the top ``limit`` rows per group.

    Spark applies the limit in each task before the shuffle, so hot keys stay cheap.
    """
    ranked = df.withColumn(
        "pos", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked if limit is None else ranked.filter(f"pos <= {limit}")


def rank_all(
    df: DataFrame, key: str, order_by: Sequence[Column | str], max_group_size: int
) -> DataFrame:
    """Rank like ``rank_top_n`` without a limit, given groups of at most ``max_group_size`` rows.

    Very large groups are sorted across multiple tasks.
    """
    if max_group_size <= MAX_TASK_ENTRIES:
        return rank_top_n(df, [key], order_by)
    indexed = numbered(df, [key, *order_by], "_index")
    group_offsets = indexed.groupBy(key).agg(F.min("_index").alias("_start"))
    return skew_join(indexed, group_offsets, key).selectExpr(
        *df.columns, "int(_index - _start + 1) AS pos"
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key, treating nulls as lowest."""
    return rank_top_n(
        df, keys, [desc_nulls_last(column) for column in order_cols], 1
    ).drop("pos")


def collect_sorted(order_col: str, *fields: Column | str) -> Column:
    """Aggregate a group of bounded size into an array of structs, sorted by ``order_col``."""
    return sort_array(collect_list(struct(order_col, struct(*fields).alias("entry"))))[
        "entry"
    ]


def collect_recs(
    ranked: DataFrame, keys: Sequence[str], item_col: str = "mid"
) -> DataFrame:
    """Collect ranked rows into one sorted ``recs`` array of ``(mid, score)`` per group. Group size must be bounded."""
    return ranked.groupBy(*keys).agg(
        collect_sorted("pos", col(item_col).alias("mid"), "score").alias("recs")
    )


def collect_paged_recs(ranked: DataFrame, key: str, item_col: str) -> DataFrame:
    """Collect ranked groups of any size into ``(key, first_pos, recs)`` pages of up to ``PAGE_ENTRIES`` entries."""
    paged = ranked.withColumn("first_pos", expr(f"pos - (pos - 1) % {PAGE_ENTRIES}"))
    return collect_recs(paged, [key, "first_pos"], item_col)


def flatten(
    df: DataFrame, item_col: str = "mid", keep_empty: bool = False
) -> DataFrame:
    """Explode ``recs`` into one row per entry, with ``pos``, the item column and ``score``.

    With ``keep_empty``, an empty list produces one row with ``pos`` 0.
    """
    passthrough_cols = [
        column for column in df.columns if column not in ("recs", "first_pos")
    ]
    first_pos = "first_pos" if "first_pos" in df.columns else "1"
    explode = posexplode_outer if keep_empty else posexplode
    return df.select("*", explode("recs").alias("_index", "_entry")).selectExpr(
        *passthrough_cols,
        f"coalesce({first_pos} + _index, 0) AS pos",
        f"_entry.mid AS {item_col}",
        "_entry.score AS score",
    )


def symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Emit each pair in both directions. Self-pairs are emitted once."""
    forward = struct(left, right)
    backward = struct(col(right).alias(left), col(left).alias(right))
    directions = when(col(left) == col(right), array(forward)).otherwise(
        array(forward, backward)
    )
    return pairs.select(
        inline(directions),
        *(column for column in pairs.columns if column not in (left, right)),
    )
