"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

Only documents longer than a sequence are split (Ding et al. 2024). Each full-length piece becomes
its own sequence. Shorter pieces are sorted by length and assigned to shards round-robin, so every
shard has the same length distribution as the corpus. Each shard is then bin-packed by an island-model
genetic algorithm: each island is a Spark group, and elites migrate in a ring topology between epochs.
"""

import json
import math
import os
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reelrank.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    map_texts,
    cache_per_worker,
    sizes_to_parent_indices,
    concat_ranges,
)
from reelrank.llm.bin_genetics import Island
from reelrank.llm.corpus import read_documents
from reelrank.llm.tokens import TOKEN_DTYPE, CachedChunkEncoder, read_vocabulary
from reelrank.operators.skew import numbered, spread
from reelrank.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is per island and epoch, and a task holds one shard's lengths."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 3
    epochs: int = 3
    children: int = 30
    seed: int = 0


class Encoder:
    """A wrapper for ``tokenizers.Tokenizer``. Plain byte-level tokenizers encode each distinct word only once."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        plain_byte_level = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._is_plain = (
            not config["normalizer"]
            and plain_byte_level.items() <= (config["pre_tokenizer"] or {}).items()
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._memo = CachedChunkEncoder()

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        skip_split = np.full(len(texts), not self._is_plain)
        for token in self._added_tokens:
            skip_split |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        return self._memo.encode(texts, skip_split, self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]


def chunk_documents(
    docs: DataFrame,
    tokenizer_json: bytes,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eod_token_id`` and split it into pieces of at most ``capacity`` tokens.

    Return ``(doc_id, piece, start, length, ids)``. Only a document's first piece can be shorter than ``capacity``.
    Null or empty text gives just ``eod_token_id``. Document ids are passed through, so null ids and duplicate
    rows get no special handling. Other columns are ignored, and empty input gives empty output.
    """
    get_encoder = cache_per_worker(docs.sparkSession, partial(Encoder, tokenizer_json))
    schema = (
        "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    chunked = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [_chunk_token_ids(get_encoder()(texts), capacity, eod_token_id)],
        schema,
    )
    return chunked.select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` in that sequence, keeping all other columns.

    Every row is placed exactly once, including duplicates, and pieces of equal length are interchangeable.
    A ``length`` that is null or outside 1 to ``capacity`` raises an error. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and empty input gives empty output.
    """
    length = when(col("length").between(1, capacity), col("length").cast("int"))
    validated_length = coalesce(
        length, raise_error(f"a piece must have 1 to {capacity} tokens")
    ).alias("length")
    unassigned = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), validated_length
    )
    rows = materialize(unassigned.withColumn("serial", monotonically_increasing_id()))
    short_pieces = rows.filter(col("length") < capacity)
    assigned = short_pieces.join(
        _assign_placements(short_pieces.drop("row"), capacity, evolution), "serial"
    )
    full_pieces = rows.filter(col("length") == capacity).selectExpr(
        "row", "serial AS sequence_id", "0L AS offset"
    )
    return full_pieces.union(assigned.select(full_pieces.columns)).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, lengths)`` rows for a training data loader."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def chunk_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk documents with the default tokenizer and add an ``ids_crc32`` checksum to each piece."""
    pieces = chunk_documents(docs, read_vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token training sequences and return each piece's placement, without token ids."""
    return pack_pieces(
        chunk_with_default_tokenizer(read_documents(spark, source), tokenizer_dir).drop(
            "ids"
        )
    )


def _chunk_token_ids(
    encoded: pa.LargeBinaryArray, capacity: int, eod_token_id: int
) -> pa.ListArray:
    data, byte_offsets = flatten_bytes(encoded)
    token_offsets = byte_offsets // TOKEN_DTYPE.itemsize
    ids = np.insert(data.view(TOKEN_DTYPE), token_offsets[1:], eod_token_id)
    n_tokens = np.diff(token_offsets) + 1
    n_pieces = (n_tokens + capacity - 1) // capacity
    text_idx = sizes_to_parent_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = n_tokens[text_idx] - (n_pieces[text_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    pieces = {
        "piece": piece_idx,
        "start": ends - lengths,
        "length": lengths,
        "ids": binary_array(ids, sizes_to_offsets(lengths)),
    }
    return list_array(pieces, n_pieces)


def _assign_placements(
    short_pieces: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Map ``(serial, length)`` pieces to ``(serial, sequence_id, offset)``. A sequence's id is its first piece's serial."""
    ranked = numbered(short_pieces, [desc("length"), "serial"], "rank")
    n_shards = max(math.ceil(ranked.count() / evolution.shard_pieces), 1)
    sharded = ranked.withColumn("shard", col("rank") % n_shards)
    shard_lengths = sharded.groupBy("shard").agg(
        sort_array(collect_list("length"), asc=False).alias("lengths")
    )
    population = shard_lengths.selectExpr(
        "*",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "cast(NULL AS array<int>) AS packing",
    )
    for epoch in range(evolution.epochs):
        if epoch:
            target_islands = f"if(elite, array(island, (island + 1) % {evolution.islands}), array(island))"
            population = population.withColumn("island", explode(expr(target_islands)))
        population = _evolve_islands(population, capacity, evolution, epoch)
    elites = materialize(
        population.filter("elite").select("shard", "island", "cost", "packing")
    )
    cogrouped = sharded.groupBy("shard").cogroup(elites.groupBy("shard"))
    return cogrouped.applyInArrow(
        _build_shard_layout, "serial bigint, sequence_id bigint, offset bigint"
    )


def _evolve_islands(
    population: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island's population for one epoch. Results are deterministic across task retries."""

    def evolve_island(group: pa.Table) -> pa.Table:
        seed = (
            evolution.seed,
            epoch,
            group["shard"][0].as_py(),
            group["island"][0].as_py(),
        )
        island = Island(
            group["lengths"][0].values.to_numpy().astype(np.int64),
            capacity,
            np.random.default_rng(seed),
        )
        existing_packings = sorted(
            (member.values.to_numpy() for member in group["packing"].drop_null()),
            key=np.ndarray.tobytes,
        )
        parents = existing_packings or island.founders(evolution.population)
        survivors = island.evolve(parents, evolution.population, evolution.children)
        island_metadata = group.select(["shard", "island", "lengths"]).take(
            [0] * len(survivors)
        )
        return pa.table(
            {
                **dict(zip(island_metadata.column_names, island_metadata.columns)),
                "packing": pa.array(survivors, pa.list_(pa.int32())),
                "cost": [island.cost(packing) for packing in survivors],
                "elite": np.arange(len(survivors)) == 0,
            }
        )

    inputs = population.select("shard", "island", "lengths", "packing")
    schema = (
        StructType(list(inputs.schema)).add("cost", "double").add("elite", "boolean")
    )
    return (
        spread(inputs, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve_island, schema)
    )


def _build_shard_layout(pieces: pa.Table, elites: pa.Table) -> pa.Table:
    """Assign a shard's pieces to the bins of its lowest-cost packing, longest first within each bin."""
    packing = elites.sort_by([("cost", "ascending"), ("island", "ascending")])[
        "packing"
    ][0].values.to_numpy()
    pieces = pieces.sort_by("rank").take(np.argsort(packing, kind="stable"))
    bin_sizes = np.bincount(packing)
    starts = sizes_to_offsets(pieces["length"].to_numpy())[:-1]
    first_piece_idx = np.repeat(sizes_to_offsets(bin_sizes)[:-1], bin_sizes)
    serials = pieces["serial"]
    return pa.table(
        {
            "serial": serials,
            "sequence_id": serials.take(first_piece_idx),
            "offset": starts - starts[first_piece_idx],
        }
    )
