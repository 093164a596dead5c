"""Rule-based quality filters for documents and their hosts, using only built-in DataFrame functions.

Rule failures are aggregated by host. Each host's failure rate is shrunk toward the corpus rate using
a beta prior fitted across all hosts. A few bad pages are therefore not enough to reject a host, while
a mostly low-quality host is dropped entirely, including the pages that pass the rules.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelrank.llm.corpus import (
    WHITESPACE_CHARS,
    doc_key,
    extract_host,
    read_documents,
    text_or_empty,
    exclude_documents,
    split_words,
)
from reelrank.llm.shrinkage import fit_prior, posterior_rate, compute_group_stats
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize

# Markup and formatting characters that are rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts.

    The base rules require at least ``min_words`` words and limit the percentage of words covered by
    repeated windows of ``repeat_window`` words. The other rules limit the percentage of symbols among
    word characters and the percentage of duplicate lines. A host is rejected if its smoothed failure
    rate, minus ``host_margin`` posterior standard deviations, exceeds both ``max_host_rate`` and the
    corpus failure rate.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 70
    max_host_rate: float = 0.5
    host_margin: float = 2.0


def judge_by_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics and rule results. ``host`` holds URLs or host names.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` flags a base rule failure and ``failed`` any rule failure. ``kept`` is true unless
    ``failed`` or ``host_rejected`` is set. ``host_rate`` is the host's smoothed failure rate.

    Null or empty texts have no words and fail, and long texts are not truncated. Values exactly at a
    threshold pass. Rows without a host are evaluated on their text alone and have a null ``host_rate``.
    IDs are passed through, so null IDs and duplicate rows get no special handling. Other columns are
    ignored, and empty input produces empty output.
    """
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = ("base_failed", "kept", "failed", "host_rate", "host_rejected")
    return _apply_rules(docs, host, rules).select(
        "doc.doc_id", *metric_cols, *result_cols
    )


def drop_by_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows rejected by ``judge_by_rules``, preserving all input columns."""
    return exclude_documents(docs, _apply_rules(docs, host, rules).filter("NOT kept"))


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document against the quality rules, using its source as the host."""
    return judge_by_rules(read_documents(spark, source))


def _apply_rules(docs: DataFrame, host: Column | str, rules: QualityRules) -> DataFrame:
    texts = docs.select(doc_key(), extract_host(host).alias("host"), text_or_empty())
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    symbols_failed = f"100 * n_symbols > {rules.max_symbol_percent} * word_chars"
    lines_failed = f"100 * n_dup_lines > {rules.max_duplicate_line_percent} * n_lines"
    doc_results = materialize(
        _compute_text_metrics(texts, rules.repeat_window)
    ).selectExpr(
        "*",
        f"{base_failed} AS base_failed",
        f"{base_failed} OR {symbols_failed} OR {lines_failed} AS failed",
    )
    joined = skew_join(
        doc_results, _evaluate_hosts(doc_results, rules), "host", "left"
    ).fillna({"host_rejected": False})
    return joined.withColumn("kept", expr("NOT (failed OR host_rejected)"))


def _evaluate_hosts(doc_results: DataFrame, rules: QualityRules) -> DataFrame:
    host_stats = compute_group_stats(
        doc_results.filter("host != ''"), ["host"], col("failed")
    )
    corpus_rate, strength = fit_prior(host_stats, [])
    rate = posterior_rate(col("total"), col("n"), corpus_rate, strength)
    stddev = sqrt(rate * (1 - rate) / (col("n") + strength + 1))
    rejected = rate - rules.host_margin * stddev > max(rules.max_host_rate, corpus_rate)
    return host_stats.select(
        "host", rate.alias("host_rate"), rejected.alias("host_rejected")
    )


def _compute_text_metrics(texts: DataFrame, window: int) -> DataFrame:
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    tokenized = texts.withColumns({"words": split_words(col("text")), "lines": lines})
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), window),
    }
    return tokenized.select(
        "doc",
        "host",
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated windows. The sort is skipped for texts with no repeated window."""

    def count_repeats(hashes: Column) -> Column:
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats, _count_covered_words(_find_duplicate_positions(hashes), window)
        ).otherwise(0)

    return when(
        size(words) > window,
        _evaluate_once(_window_hashes(words, window), count_repeats),
    ).otherwise(0)


def _window_hashes(words: Column, window: int) -> Column:
    """Compute a 64-bit hash of each ``window``-word n-gram by recursively combining the hashes of its halves."""
    if window == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_halves(hashes: Column) -> Column:
        left, right = (
            F.slice(hashes, start, size(hashes) - window // 2)
            for start in (1, window // 2 + 1)
        )
        return zip_with(
            left, right, lambda left_hash, right_hash: xxhash64(left_hash, right_hash)
        )

    return _evaluate_once(_window_hashes(words, (window + 1) // 2), combine_halves)


def _find_duplicate_positions(values: Column) -> Column:
    """Return the positions of all values that occur more than once, in ascending order."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (item.value == get(sorted_items, i - 1).value) | (
                item.value == get(sorted_items, i + 1).value
            )

        return F.filter(sorted_items, is_duplicate).place

    indexed = transform(
        values,
        lambda value, position: struct(value.alias("value"), position.alias("place")),
    )
    return sort_array(_evaluate_once(sort_array(indexed), find_adjacent_duplicates))


def _count_covered_words(sorted_starts: Column, window: int) -> Column:
    """Count the words covered by the union of the windows starting at ``sorted_starts``."""

    def count_new_words(starts: Column) -> Column:
        return transform(
            starts, lambda start, i: least(lit(window), start - get(starts, i - 1))
        )

    return aggregate(
        _evaluate_once(sorted_starts, count_new_words), lit(0), lambda acc, x: acc + x
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]
