"""License detection by diagonal voting, as used in sequence alignment (Pearson and Lipman 1988).

Every word shingle in the corpus is joined to an index of shingle positions in the templates.
Each hit votes for a diagonal: the word offset at which the template would start in the document.
Insertions and deletions shift the diagonal slightly, so nearby diagonals are merged into bands.
Only bands with enough votes are re-read and verified by edit distance.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lag,
    posexplode,
)

from reelrank.llm.batches import list_array, map_texts
from reelrank.llm.corpus import doc_key, split_by_bloom_match, read_documents
from reelrank.llm.license_templates import BASE_TEMPLATES, TEMPLATES, Template
from reelrank.llm.words import ALPHANUMERIC, Words, rolling_hashes
from reelrank.session import create_local_df
from reelrank.sources.scratch import materialize

# Words per shingle. A shorter template forms a single shingle.
SHINGLE_WORDS = 3
# Templates are sent to every task, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000

MATCHES_SCHEMA = "array<struct<start: bigint, size: int, template: int, label: string, similarity: double>>"


class _CompiledTemplate(NamedTuple):
    label: str
    words: list[bytes]
    max_edits: int
    run_words: int
    runs: list[int]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Match license templates and return ``(doc_id, n_words, matches)`` for every row.

    Words are sequences of letters, digits and non-ASCII characters, ignoring ASCII case. Each match has
    a ``start`` and ``size`` in words, the ``template`` index and ``label``, and a ``similarity`` of
    1 - edits / template words. Matches are sorted. Every occurrence of an exact template is reported.
    Overlapping matches of a fuzzy template are resolved by fewest edits, then earliest start.

    Null or empty text has no words or matches, and long texts are not truncated. Null ids and duplicate
    rows get no special handling. Other columns are ignored, and empty input gives empty output.
    """
    patterns = [_pattern(template) for template in templates]
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words together"
        )
    texts = docs.select(doc_key(), "text")
    bands = materialize(_find_candidate_bands(texts, patterns))
    candidates, non_candidates = split_by_bloom_match(texts, bands)
    with_bands = candidates.join(bands, "doc", "left").unionByName(
        non_candidates, allowMissingColumns=True
    )
    verify = partial(_verify_candidates, patterns=patterns)
    schema = f"n_words bigint, matches {MATCHES_SCHEMA}"
    return map_texts(
        with_bands.select("doc.doc_id", "text", "bands"), verify, schema, ["bands"]
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with the licenses it mentions and locate the generic license family phrases."""
    base_matches = F.filter(
        "matches", lambda match: match.template < len(BASE_TEMPLATES)
    )
    return (
        scan_licenses(read_documents(spark, source))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
            "concat_ws(',', sort_array(array_distinct(matches.label))) AS labels",
            "coalesce(array_max(matches.similarity), 0D) AS score",
        )
    )


def _pattern(template: Template) -> _CompiledTemplate:
    words = _words(pa.array([template.text], pa.large_binary()))
    n_words = len(words.values)
    shingle_size = min(SHINGLE_WORDS, n_words)
    max_edits = int(template.tolerance * n_words)
    if not n_words or n_words - shingle_size + 1 <= shingle_size * max_edits:
        raise ValueError(
            f"template {template.text!r} is empty, or so tolerant that a match might get no vote"
        )
    shingle_hashes = rolling_hashes(words.hashes(), shingle_size).tolist()
    return _CompiledTemplate(
        template.label,
        words.values.to_pylist(),
        max_edits,
        shingle_size,
        shingle_hashes,
    )


def _find_candidate_bands(
    texts: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    """Return ``(doc, bands)``, where each band holds a template index and its lowest and highest merged diagonals.

    An edit changes at most ``run_words`` shingles and shifts the diagonal by at most one, so no match is missed.
    """
    index_rows = [
        (
            shingle_hash,
            template_idx,
            position,
            pattern.max_edits,
            len(pattern.runs) - pattern.run_words * pattern.max_edits,
        )
        for template_idx, pattern in enumerate(patterns)
        for position, shingle_hash in enumerate(pattern.runs)
    ]
    index = create_local_df(
        texts.sparkSession,
        index_rows,
        "run bigint, template int, place int, max_edits int, min_votes int",
    )
    sizes = sorted({pattern.run_words for pattern in patterns})
    schema = ", ".join(f"runs{size} array<bigint>" for size in sizes)
    hashed = map_texts(texts, partial(_hash_shingles, sizes=sizes), schema)
    shingles = hashed.select("doc", explode(array(*hashed.columns[1:])).alias("runs"))
    hits = shingles.select("doc", posexplode("runs").alias("word", "run")).join(
        broadcast(index), "run"
    )

    group_keys = "doc", "template", "max_edits", "min_votes"
    votes = hits.groupBy(*group_keys, expr("word - place AS diagonal")).count()
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    with_gaps = votes.withColumn(
        "apart", col("diagonal") - lag("diagonal").over(window) > col("max_edits")
    )
    bands = (
        with_gaps.withColumn("band", count_if("apart").over(window))
        .groupBy(*group_keys, "band")
        .agg(
            expr(
                "struct(template, min(diagonal) AS low, max(diagonal) AS high) AS extent"
            ),
            expr("sum(count) AS votes"),
        )
    )
    return (
        bands.filter("votes >= min_votes")
        .groupBy("doc")
        .agg(collect_list("extent").alias("bands"))
    )


def _words(texts: pa.LargeBinaryArray) -> Words:
    return Words(texts, ALPHANUMERIC, lower=True)


def _hash_shingles(texts: pa.Array, sizes: list[int]) -> list:
    words = _words(texts)
    hashes, columns = words.hashes(), []
    for size in sizes:
        starts, counts = words.windows(size)
        columns.append(list_array(rolling_hashes(hashes, size)[starts], counts))
    return columns


def _verify_candidates(
    texts: pa.Array, bands: pa.ListArray, patterns: list[_CompiledTemplate]
) -> list:
    words, matches = _words(texts), []
    for text_start, n_words, text_bands in zip(
        words.firsts.tolist(), words.counts.tolist(), bands.to_pylist()
    ):
        text_spans = []
        for band in text_bands or ():
            pattern = patterns[band["template"]]
            start = max(band["low"] - pattern.max_edits, 0)
            end = min(band["high"] + len(pattern.words) + pattern.max_edits, n_words)
            spans = _find_approximate_spans(
                words.values[text_start + start : text_start + end], pattern
            )
            text_spans += [
                (edits, start + offset, size, band["template"])
                for edits, offset, size in spans
            ]
        matches.append(sorted(_select_best_matches(text_spans, patterns)))
    return [words.counts, matches]


def _find_approximate_spans(
    words: pa.Array, pattern: _CompiledTemplate
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(edits, start, size)`` for the best span ending at each word, if within ``max_edits`` (Sellers 1980).

    Each dynamic programming cell encodes ``edits * scale + start``, so taking the minimum also tracks the span start.
    """
    pattern_words = pa.array(pattern.words, words.type)
    codes = pc.index_in(words, pattern_words).fill_null(-1).to_numpy()
    ends = np.arange(len(words) + 1)
    scale = len(words) + 1
    cells = ends
    for code in pc.index_in(pattern_words, pattern_words).to_numpy():
        row = cells + scale
        row[1:] = np.minimum(row[1:], cells[:-1] + scale * (codes != code))
        cells = np.minimum.accumulate(row - ends * scale) + ends * scale
    for end in np.flatnonzero(cells // scale <= pattern.max_edits).tolist():
        edits, start = divmod(int(cells[end]), scale)
        yield edits, start, end - start


def _select_best_matches(
    spans: list[tuple[int, int, int, int]], patterns: list[_CompiledTemplate]
) -> Iterator[tuple]:
    covered = set()
    for edits, start, size, template_idx in sorted(spans):
        pattern = patterns[template_idx]
        positions = [
            (template_idx, word_idx) for word_idx in range(start, start + size)
        ]
        if not pattern.max_edits or covered.isdisjoint(positions):
            covered.update(positions)
            yield start, size, template_idx, pattern.label, 1 - edits / len(
                pattern.words
            )
