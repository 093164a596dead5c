"""Joins, row numbering and window functions that stay distributed under key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from reelrank.functions.numbers import hash_bucket
from reelrank.session import get_task_count
from reelrank.sources.scratch import materialize

# Maximum rows per segment when splitting a key for a sliding window.
SEGMENT_ROWS = 1024
# Approximate rows per salt value when splitting a hot key across blocks.
SLICE_ROWS = 50_000

_UNBOUNDED_PARTITIONS = 2**31 - 1


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a ``lookup`` that was just grouped by the join key.

    Adaptive query execution splits a skewed partition only if the join itself shuffles both sides.
    By default, Spark would reuse the lookup's partitioning and send the hot key to one task. The
    coalesce moves no data; it only hides that partitioning from the planner. For the same reason,
    the next step must not group by the join keys.
    """
    return df.join(lookup.coalesce(_UNBOUNDED_PARTITIONS), on, how)


def assign_salted_blocks(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Add a 0-based ``_block`` ID by hashing ``key``, salting hot keys across multiple blocks."""
    salt_counts = df.groupBy(key).agg(
        expr(f"int(ceil(count(*) / {SLICE_ROWS})) AS _slices")
    )
    salt = hash_bucket(struct(*df.columns), expr("ifnull(_slices, 1)"))
    block = pmod(hash_bucket(key, n_blocks) + salt, n_blocks).alias("_block")
    return df.join(broadcast(salt_counts.filter("_slices > 1")), key, "left").select(
        *df.columns, block
    )


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all tasks by ``columns``, ahead of work that is expensive relative to the input size.

    The columns are hashed in reverse order so Spark does not eliminate the shuffle after a groupBy on them.
    Follow with a merge join hint on the same columns, or Spark may broadcast the rows and undo the repartition.
    """
    return df.repartition(get_task_count(df.sparkSession), *reversed(columns))


def numbered(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add a global 0-based row number in the given total order, avoiding a single-partition sort.

    Rows are numbered within each range partition, then offset using the partition sizes, which are
    collected to the driver as one row per partition.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = materialize(ordered.withColumns(id_exprs))
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_rows = 0
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = cumulative_rows - first_row_id
        cumulative_rows += n_rows
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return indexed.selectExpr(*df.columns, f"_serial + {offset_expr} AS {name}")


def assign_segments(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Sort by ``key`` and ``order_col``, adding a global ``index`` and a ``segment`` ID per ``SEGMENT_ROWS`` rows."""
    return numbered(df, [key, order_col], "index").withColumn(
        "segment", expr(f"index div {SEGMENT_ROWS}")
    )


def with_sliding_window(
    df: DataFrame,
    key: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    preceding: int,
    following: int,
) -> DataFrame:
    """Add per-key window columns that read at most ``preceding`` rows back and ``following`` rows ahead.

    The input must come from ``assign_segments``. Each segment is padded with copies of the adjacent
    rows, so no task has to sort all rows of a hot key.
    """
    segment_ids = f"sequence(greatest(index - {following}, 0) div {SEGMENT_ROWS}, (index + {preceding}) div {SEGMENT_ROWS})"
    padded = df.withColumn("_host", explode(expr(segment_ids)))
    windowed = padded.withColumns(
        build_columns(Window.partitionBy(key, "_host").orderBy("index"))
    )
    return windowed.filter("_host = segment").drop("_host")
