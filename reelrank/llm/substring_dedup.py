"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is partitioned by
content. A window's anchor is its word n-gram with the smallest hash (a minimizer, Roberts et al.
2004). Identical windows have identical anchors, and adjacent windows usually share an anchor:

1. Split documents into passages, which are runs of consecutive windows with the same anchor. A
   passage whose anchor occurs only once cannot contain duplicates and is skipped.
2. Shard the remaining passages by anchor. Each shard indexes its earlier passages, queries the index
   with the later ones, and reports the positions where the match length reaches a full window.
3. Salt anchors that are too frequent for one shard across several. The first occurrences from those
   shards are compared in a further pass, using the hash of the whole window as the anchor.

Hashes are only used to group candidates; the index compares the actual words.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    map_texts,
    sizes_to_parent_indices,
    concat_ranges,
    run_starts,
)
from reelrank.llm.corpus import (
    doc_key,
    split_by_bloom_match,
    read_documents,
    text_or_empty,
    split_words,
)
from reelrank.llm.fm_index import FMIndex
from reelrank.llm.words import Words, rolling_hashes
from reelrank.operators.skew import skew_join
from reelrank.session import core_count, get_task_count
from reelrank.sources.scratch import ScratchTables, materialize

ANCHOR_WORDS = 6
# Maximum windows per passage. Bounds the passage length when repetitive text keeps producing the same anchor.
PASSAGE_WINDOWS = 64
# Average number of passages per shard, and the approximate maximum that one anchor may contribute to a shard.
SHARD_PASSAGES = 20_000
ANCHOR_PASSAGES = 1_000

SPANS_SCHEMA = "array<struct<start: int, size: int>>"


def find_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``(doc_id, text, n_removed, spans)`` for each input row, with repeated spans removed from the text.

    A word is removed if it is part of a sequence of ``window`` words that also starts earlier in the
    same document or in one with a smaller ID. ``spans`` lists the zero-based ``(start, size)`` of each
    removed span, in words. Whitespace before a removed span is preserved, as is all other text.

    Null, empty and short texts are unchanged, and long texts are not truncated. Null IDs sort first,
    and different texts with the same ID are ordered by hash. Duplicate rows count as one document and
    get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _remove_repeated_text(docs.select("doc_id", "text"), window).select(
        "row.doc_id", "text", "n_removed", "spans"
    )


def drop_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate text as in ``find_repeats``, preserving all columns and dropping rows with every word removed."""
    deduplicated = _remove_repeated_text(docs, window).where("NOT emptied")
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that repeat an earlier passage, and hash the remaining words with SHA-256."""
    deduplicated = find_repeats(read_documents(spark, source)).withColumn(
        "kept", split_words(text_or_empty())
    )
    return deduplicated.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def _remove_repeated_text(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(row, text, n_removed, spans, emptied)``, where the ``row`` struct holds the other input columns."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    row_struct = struct("*").withField("text", lit("")).alias("row")
    keyed_docs = docs.select(doc_key(), row_struct, col("text").cast("string"))
    repeats = _find_repeated_spans(keyed_docs.drop("row"), window)
    candidates, unmatched = split_by_bloom_match(keyed_docs, repeats)
    with_spans = candidates.join(repeats, "doc", "left").selectExpr(
        "row", "text", "spans", "text IS NULL AS missing"
    )
    stripped = map_texts(
        with_spans,
        _remove_spans,
        f"rest binary, n_removed bigint, spans {SPANS_SCHEMA}, emptied boolean",
        ["spans"],
    )
    deduplicated = stripped.selectExpr(
        "row",
        "if(missing, NULL, string(rest)) AS text",
        "n_removed",
        "spans",
        "emptied",
    )
    return deduplicated.union(
        unmatched.selectExpr(
            "row", "text", "0L", f"cast(array() AS {SPANS_SCHEMA})", "false"
        )
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc, spans)`` for documents that contain repeated text. Spans may overlap."""
    with ScratchTables(texts.sparkSession) as scratch:
        passages, pass_results = _find_candidate_passages(texts, window, scratch), []
        while True:
            pass_results.append(scratch.add(_search_passages(passages, window)))
            scratch.release(passages)
            unresolved = pass_results[-1].where("text IS NOT NULL")
            if unresolved.isEmpty():
                break
            rehashed = unresolved.selectExpr(
                "*", f"xxhash64({len(pass_results)}, text) AS anchor", "false AS loops"
            )
            passages = scratch.add(_filter_shared_anchors(rehashed))

        repeats = reduce(DataFrame.union, pass_results).where("text IS NULL")
        return materialize(
            repeats.groupBy("doc").agg(
                collect_list(struct("start", "size")).alias("spans")
            )
        )


def _find_candidate_passages(
    texts: DataFrame, window: int, scratch: ScratchTables
) -> DataFrame:
    """Materialize passages with a non-unique anchor, with their ``text``. Each step releases the previous table."""
    schema = (
        "passages array<struct<anchor: bigint, start: int, size: int, loops: boolean>>"
    )
    with_passages = map_texts(texts, partial(_extract_passages, window=window), schema)
    all_passages = scratch.add(with_passages.select("doc", inline("passages")))
    spans_agg = collect_set(struct("start", "size", "anchor", "loops", "spread")).alias(
        "spans"
    )
    candidate_spans = scratch.add(
        _filter_shared_anchors(all_passages).groupBy("doc").agg(spans_agg)
    )
    scratch.release(all_passages)
    candidate_passages = scratch.add(_join_span_texts(texts, candidate_spans))
    scratch.release(candidate_spans)
    return candidate_passages


def _filter_shared_anchors(passages: DataFrame) -> DataFrame:
    """Keep passages with a non-unique anchor and add ``spread``, the number of shards to salt the anchor across."""
    counts = (
        passages.groupBy("anchor").agg(expr("sum(if(loops, 2, 1)) AS n")).where("n > 1")
    )
    return skew_join(
        passages,
        counts.selectExpr("anchor", f"ceil(n / {ANCHOR_PASSAGES}) AS spread"),
        "anchor",
    )


def _join_span_texts(texts: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Return one row per span in ``doc_spans``, with the span's ``text``."""
    candidates, _ = split_by_bloom_match(texts, doc_spans)
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    joined = (
        candidates.withColumn("copy", row_number)
        .where("copy = 1")
        .join(doc_spans, "doc")
    )
    with_span_texts = map_texts(
        joined.selectExpr("doc", "text", "spans", "spans AS outline"),
        _extract_span_texts,
        "quote array<binary>",
        ["spans"],
    )
    exploded = with_span_texts.select("doc", inline(arrays_zip("outline", "quote")))
    return exploded.selectExpr("doc", "outline.*", "quote AS text")


def _search_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return ``(doc, start, size, text)`` for repeated spans (null text) and unresolved windows (non-null text)."""
    spark = passages.sparkSession
    n_shards = max(core_count(spark), math.ceil(passages.count() / SHARD_PASSAGES))
    shard_expr = (
        f"int(pmod(xxhash64(anchor, pmod(xxhash64(doc, start), spread)), {n_shards}))"
    )
    sharded = passages.withColumn("shard", expr(shard_expr)).repartitionById(
        min(n_shards, get_task_count(spark)), "shard"
    )
    schema = StructType.fromDDL(
        "doc struct<doc_id: bigint, hash: bigint>, start int, size int, text binary"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda table: _search_shard(table, window).cast(to_arrow_schema(schema)), schema
    )


def _extract_passages(texts: pa.Array, window: int) -> list:
    """Split each text into ``(anchor, start, size, loops)`` passages, measured in words.

    ``loops`` is true if the anchor occurs more than once within the passage.
    """
    words = Words(texts)
    anchor_words = min(ANCHOR_WORDS, window)
    ngram_hashes = rolling_hashes(words.hashes(), anchor_words)
    # Pack the position into each hash's low 32 bits so the sliding minimum also gives the argmin (leftmost on ties).
    minima = (ngram_hashes >> 32 << 32) | np.arange(len(ngram_hashes))
    width = 1
    n_ngrams = window - anchor_words + 1
    while width < n_ngrams:
        step = min(width, n_ngrams - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    windows, counts = words.windows(window)
    anchor_positions = minima[windows] & 0xFFFFFFFF
    text_ids = sizes_to_parent_indices(counts)
    offsets = concat_ranges(0, counts)
    run_lengths = np.diff(
        run_starts(ngram_hashes[anchor_positions], text_ids), append=len(windows)
    )
    passage_starts = np.flatnonzero(
        concat_ranges(0, run_lengths) % PASSAGE_WINDOWS == 0
    )
    n_windows = np.diff(passage_starts, append=len(windows))
    passage_fields = {
        "anchor": ngram_hashes[anchor_positions[passage_starts]],
        "start": offsets[passage_starts],
        "size": n_windows + window - 1,
        "loops": anchor_positions[passage_starts]
        != anchor_positions[passage_starts + n_windows - 1],
    }
    return [
        list_array(
            passage_fields, np.bincount(text_ids[passage_starts], minlength=len(texts))
        )
    ]


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("doc.doc_id", "doc.hash", "start")]
    passages = passages.take(
        pc.sort_indices(passages.flatten(), sort_keys, null_placement="at_start")
    )
    # Dictionary-encode the text so identical passages share an ID. IDs are assigned in order of first appearance.
    encoded = (
        passages["text"].cast(pa.large_binary()).combine_chunks().dictionary_encode()
    )
    words = Words(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    first_occurrences = _find_first_occurrences(passages, words, text_ids, window)

    n_windows = words.counts[text_ids] - window + 1
    passage_ids = sizes_to_parent_indices(n_windows)
    offsets = concat_ranges(0, n_windows)
    window_starts = words.firsts[text_ids][passage_ids] + offsets
    is_duplicate_text = text_ids <= np.maximum.accumulate(np.append(-1, text_ids[:-1]))
    is_repeated = (
        first_occurrences[window_starts]
        < window_starts + is_duplicate_text[passage_ids]
    )

    def build_results(
        windows: np.ndarray, sizes: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        starts = passages["start"].to_numpy()[passage_ids[windows]] + offsets[windows]
        return pa.table(
            {
                "doc": passages["doc"].take(passage_ids[windows]),
                "start": starts,
                "size": sizes,
                "text": texts,
            }
        )

    run_offsets = run_starts(passage_ids, is_repeated)
    span_sizes = (np.diff(run_offsets, append=len(passage_ids)) + window - 1)[
        is_repeated[run_offsets]
    ]
    unresolved = np.flatnonzero(
        ~is_repeated & (passages["spread"].to_numpy()[passage_ids] > 1)
    )
    window_sizes = np.full(len(unresolved), window)
    return pa.concat_tables(
        [
            build_results(
                run_offsets[is_repeated[run_offsets]],
                span_sizes,
                pa.nulls(len(span_sizes), pa.large_binary()),
            ),
            build_results(
                unresolved,
                window_sizes,
                words.joined(window_starts[unresolved], window_sizes),
            ),
        ]
    )


def _find_first_occurrences(
    passages: pa.Table, words: Words, text_ids: np.ndarray, window: int
) -> np.ndarray:
    """For each word position in the distinct texts, return the first indexed position of the same window.

    Positions with no match get a sentinel past the last word. An anchor's last passage has no successor
    and is not indexed; its first has no predecessor and is not queried. A passage with ``loops`` set can
    match itself, so it is both indexed and queried.
    """
    first_occurrences = np.full(len(words.values), len(words.values))
    anchors = passages["anchor"].to_numpy()
    self_match_ids = text_ids[passages["loops"].to_numpy()]
    by_anchor = np.argsort(anchors, kind="stable")
    has_next = anchors[by_anchor[:-1]] == anchors[by_anchor[1:]]
    index_ids, query_ids = (
        np.union1d(text_ids[rows[has_next]], self_match_ids)
        for rows in (by_anchor[:-1], by_anchor[1:])
    )
    if not len(index_ids):
        return first_occurrences

    _, symbols = words.vocabulary()
    index_positions, query_positions = (
        concat_ranges(words.firsts[ids], words.counts[ids])
        for ids in (index_ids, query_ids)
    )
    index = FMIndex(symbols[index_positions], words.counts[index_ids], window)
    lengths, match_positions = index.matching_statistics(
        symbols[query_positions], words.counts[query_ids]
    )
    first_occurrences[query_positions[lengths >= window]] = index_positions[
        match_positions[lengths >= window]
    ]
    return first_occurrences


def _spans_to_word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's starting word index in the batch, each span's size, and the number of spans per text."""
    counts = spans.value_lengths().fill_null(0).to_numpy()
    flat = spans.flatten()
    return (
        np.repeat(words.firsts, counts) + flat.field("start").to_numpy(),
        flat.field("size").to_numpy(),
        counts,
    )


def _extract_span_texts(texts: pa.Array, spans: pa.ListArray) -> list:
    words = Words(texts)
    starts, sizes, counts = _spans_to_word_ranges(words, spans)
    return [list_array(words.joined(starts, sizes), counts)]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    """Return each row's remaining text, removed word count, merged spans, and whether every word was removed."""
    words, (data, offsets) = Words(texts), flatten_bytes(texts)
    starts, sizes, _ = _spans_to_word_ranges(words, spans)
    is_removed = np.zeros(len(words.values), bool)
    is_removed[concat_ranges(starts, sizes)] = True

    text_ids = sizes_to_parent_indices(words.counts)
    run_offsets = run_starts(text_ids, is_removed)
    starts = run_offsets[is_removed[run_offsets]]
    sizes = np.diff(run_offsets, append=len(is_removed))[is_removed[run_offsets]]
    merged_spans = {"start": starts - words.firsts[text_ids[starts]], "size": sizes}
    n_spans = np.bincount(text_ids[starts], minlength=len(texts))

    byte_ends = np.minimum(
        np.append(words.starts, len(data))[starts + sizes],
        offsets[text_ids[starts] + 1],
    )
    byte_sizes = byte_ends - words.starts[starts]
    remaining_bytes = np.delete(data, concat_ranges(words.starts[starts], byte_sizes))
    n_removed = np.bincount(text_ids[is_removed], minlength=len(texts))
    return [
        binary_array(
            remaining_bytes,
            offsets - sizes_to_offsets(byte_sizes)[sizes_to_offsets(n_spans)],
        ),
        n_removed,
        list_array(merged_spans, n_spans),
        (n_removed == words.counts) & (n_removed > 0),
    ]
