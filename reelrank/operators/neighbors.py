"""Read, validate and compare stored similar-movie lists.

Lists computed by this project have a ``first_pos``. They are already valid and sorted, and their scores
are compared at nine decimal places. External lists have a null ``first_pos``; they are cleaned on read,
and their scores are compared without rounding.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelrank.functions.numbers import as_column, hash_bucket, is_finite, nine_decimals
from reelrank.operators.ranking import score_desc_order, rank_all, sort_entries
from reelrank.operators.skew import skew_join

# Target entries per lookup map, and maximum maps per list. Maps grow larger once the maximum is reached.
MAP_ENTRIES = 64
MAX_MAPS = 256


def explode_ranked_neighbors(neighbor_lists: DataFrame) -> DataFrame:
    """Return ``(mid, other_mid, pos, score)`` for each list's distinct neighbors, most similar first.

    Each list is sorted within its own row, which avoids a shuffle.
    """
    sorted_entries = _clean_if_external(
        sort_entries(_deduplicate_entries(), comparable=lambda score: score)
    )
    return neighbor_lists.select(
        "mid", "first_pos", posexplode(sorted_entries).alias("index", "entry")
    ).selectExpr(
        "mid",
        "entry.mid AS other_mid",
        "ifnull(first_pos, 1) + index AS pos",
        "entry.score AS score",
    )


def explode_similarities(neighbor_lists: DataFrame) -> DataFrame:
    """Return ``(mid, other_mid, score)`` like ``explode_ranked_neighbors``, but without sorting."""
    return neighbor_lists.select(
        "mid",
        inline(_clean_if_external(_deduplicate_entries())).alias("other_mid", "score"),
    )


def build_neighbor_lookup(neighbor_lists: DataFrame, threshold: float) -> DataFrame:
    """Return ``(mid, close)`` with the neighbors scoring above ``threshold``, for use with ``lookup_similarity``.

    Spark map lookups are linear scans, so a long list is hash-bucketed into several small maps.
    """
    entries = F.filter(
        _clean_if_external(_deduplicate_entries()),
        lambda entry: _comparison_score(entry["score"]) > threshold,
    )
    n_maps = F.expr(f"least(int(size(entries) div {MAP_ENTRIES}) + 1, {MAX_MAPS})")

    def build_bucket_map(bucket: Column) -> Column:
        return map_from_entries(
            F.filter(
                "entries", lambda entry: hash_bucket(entry["mid"], n_maps) == bucket
            )
        )

    maps = transform(sequence(lit(0), n_maps - 1), build_bucket_map)
    # Make the column non-nullable so Spark does not evaluate it again for a null check.
    return neighbor_lists.select("mid", entries.alias("entries")).select(
        "mid", coalesce(maps, array()).alias("close")
    )


def lookup_similarity(other_mid: Column | str) -> Column:
    """Look up a movie's score in a ``build_neighbor_lookup`` row, returning null if it is absent."""
    return col("close")[hash_bucket(other_mid, size("close"))][as_column(other_mid)]


def filter_usable_lists(neighbor_lists: DataFrame) -> DataFrame:
    """Keep the lists that contain at least one other movie with a finite score."""
    return neighbor_lists.filter(
        exists(_valid_entries(), lambda entry: entry["mid"] != col("mid"))
    )


def count_list_violations(
    neighbor_lists: DataFrame, movies: DataFrame, threshold: float
) -> DataFrame:
    """Count, per list, the entries that violate each invariant of a newly computed list."""
    validated = neighbor_lists.withColumn("sound", _valid_entries())
    count_exprs = {
        "n_entries": "size(recs)",
        "n_broken": "size(recs) - size(sound)",
        "n_self": "size(filter(sound, entry -> entry.mid = mid))",
        "n_repeated": "size(sound) - size(array_distinct(sound.mid))",
        "n_weak": f"size(filter(sound, entry -> entry.score <= {float(threshold)}D))",
        "n_unordered": "size(filter(sound, (entry, i) -> i > 0 AND entry.score > sound[i - 1].score))",
    }
    list_counts = validated.groupBy("mid").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items())
    )

    pairs = validated.selectExpr("mid", "explode(sound.mid) AS other_mid")
    reverse_pairs = validated.selectExpr(
        "mid AS other_mid", "explode(array_distinct(sound.mid)) AS mid", "1 AS mutual"
    )
    known_movies = movies.selectExpr("mid AS other_mid", "1 AS known").distinct()
    joined = skew_join(
        pairs.join(reverse_pairs, ["mid", "other_mid"], "left"),
        known_movies,
        "other_mid",
        "left",
    )
    reference_violations = joined.groupBy("mid").agg(
        F.expr("count_if(known IS NULL) AS n_unknown"),
        F.expr("count_if(mutual IS NULL) AS n_one_sided"),
    )
    return list_counts.join(reference_violations, "mid", "left").fillna(0)


def diff_neighbor_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each pair in either input with both scores and an ``outcome`` of 'added', 'removed' or 'kept'."""
    old = old.selectExpr("mid", "other_mid", "score AS old_score")
    new = new.selectExpr("mid", "other_mid", "score AS new_score")
    change_type = (
        when(isnull("old_score"), "added")
        .when(isnull("new_score"), "removed")
        .otherwise("kept")
    )
    return old.join(new, ["mid", "other_mid"], "full").withColumn(
        "outcome", change_type
    )


def blend_similarities(
    pairs: DataFrame, content_weight: float, max_group_size: int
) -> DataFrame:
    """Rank each movie's neighbors by a weighted mean of ``model_sim`` and ``content_sim``.

    ``max_group_size`` is an upper bound on the neighbors per movie in ``pairs``.
    """
    score = (
        col("model_sim") * (1 - content_weight) + col("content_sim") * content_weight
    )
    ranked = rank_all(
        pairs.withColumn("score", score),
        "mid",
        score_desc_order("other_mid"),
        max_group_size,
    )
    return ranked.select("mid", "other_mid", "pos", "model_sim", "content_sim", "score")


def _clean_if_external(cleaned_entries: Column) -> Column:
    """Return ``cleaned_entries`` for an external list, and ``recs`` unchanged otherwise."""
    return when(isnull("first_pos"), cleaned_entries).otherwise(col("recs"))


def _deduplicate_entries() -> Column:
    """Return the last valid entry for each neighbor, since updates are appended to the list."""

    def add_sort_key(entry: Column, index: Column) -> Column:
        return struct(
            entry["mid"].alias("mid"), (-index).alias("age"), entry.alias("entry")
        )

    def keep_first_per_movie(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["mid"].eqNullSafe(get(entries, i - 1)["mid"]),
        )["entry"]

    valid_entries = _valid_entries()
    # Wrap in a single-element array so Spark does not repeat the sort for every entry.
    deduplicated = transform(
        array(sort_array(transform(valid_entries, add_sort_key))), keep_first_per_movie
    )[0]
    return when(
        F.expr("size(array_distinct(recs.mid)) = size(recs)"), valid_entries
    ).otherwise(deduplicated)


def _comparison_score(score: Column) -> Column:
    return when(isnull("first_pos"), score).otherwise(nine_decimals(score))


def _valid_entries() -> Column:
    return F.filter(
        "recs", lambda entry: entry["mid"].isNotNull() & is_finite(entry["score"])
    )
