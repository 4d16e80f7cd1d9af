"""Pack documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost, which is the sum
of its pieces' squared lengths. See Panigrahy et al., "Heuristics for vector bin packing", 2011.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from mastwatch.llm.columns import let
from mastwatch.llm.encoding import ID_TYPE, Encoder
from mastwatch.llm.tasks import SharedModel, map_texts
from mastwatch.session import materialize


@dataclass(frozen=True)
class BinPackingConfig:
    """Sequence capacities and the heuristic for choosing among sequences that can fit a piece.

    Demand and remaining capacity are normalized by the total capacity. The ``norm`` rule minimizes the
    weighted norm of the capacity left after placement; ``dot`` minimizes the weighted dot product of
    demand and remaining capacity. ``attention_share`` is the attention capacity as a fraction of
    ``tokens`` squared; a piece that exceeds it on its own is placed in a separate sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(
            self.tokens, self.documents, self.attention_share
        ) <= 0 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "Capacities must be positive, and the rule 'norm' or 'dot'"
            )


def pack_best_fit(
    lengths: np.ndarray, config: BinPackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack descending ``lengths``; return each piece's bin ID (the index of the bin's first piece) and token offset."""
    capacity = np.array(
        [config.tokens, config.documents, config.attention_share * config.tokens**2]
    )
    weights = np.array(config.weights) / capacity**2
    remaining = np.empty((3, len(lengths)))
    first_pieces = np.empty(len(lengths), np.int64)
    n_bins = 0
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2], float)
        candidate_bins = np.flatnonzero(
            (remaining[:, :n_bins] >= demand[:, None]).all(axis=0)
        )
        if len(candidate_bins):
            available = remaining[:, candidate_bins]
            cost = (
                (available - demand[:, None]) ** 2
                if config.rule == "norm"
                else available * demand[:, None]
            )
            best_bin = candidate_bins[np.argmin(weights @ cost)]
        else:
            best_bin, n_bins = n_bins, n_bins + 1
            remaining[:, best_bin], first_pieces[best_bin] = capacity, piece
        bin_ids[piece], offsets[piece] = (
            first_pieces[best_bin],
            config.tokens - remaining[0, best_bin],
        )
        remaining[:, best_bin] -= demand
    return bin_ids, offsets


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = BinPackingConfig.tokens,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``. When a document is split, the
    first piece holds the remainder and all others are full. Null or empty text yields one piece
    containing only ``end_id``. Document IDs may be null or duplicated.
    """

    def split_into_pieces(ids: Column) -> Column:
        n_tokens = (octet_length(ids) / ID_TYPE.itemsize).cast("long")

        def build_piece(end: Column, index: Column) -> Column:
            length = least(end, lit(max_tokens))
            token_ids = substr(
                ids, (end - length) * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            )
            return struct(
                index.alias("piece"),
                (end - length).alias("start"),
                length.alias("length"),
                token_ids.alias("token_ids"),
            )

        return transform(
            sequence((n_tokens - 1) % max_tokens + 1, n_tokens, lit(max_tokens)),
            build_piece,
        )

    encoder = SharedModel(docs.sparkSession, Encoder(tokenizer_path))
    ids = map_texts(lambda texts: encoder.get().encode(texts, end_id), pa.binary())
    return docs.select("doc_id", ids.alias("ids")).select(
        "doc_id", inline(let(col("ids"), split_into_pieces))
    )


def _assign_shards(indexed_df: DataFrame, shard_pieces: int) -> DataFrame:
    """Hash-partition each piece's ``serial`` and ``length`` into shards, salting shards skewed by duplicate IDs."""
    lengths_df = indexed_df.selectExpr(
        "serial",
        "bigint(row.length) AS length",
        "xxhash64(row.doc_id, row.piece) AS draw",
    )
    sharded_df = lengths_df.withColumn(
        "shard", pmod("draw", lit(max(1, math.ceil(indexed_df.count() / shard_pieces))))
    )
    skewed_df = materialize(
        sharded_df.groupBy("shard").count().filter(col("count") > 2 * shard_pieces)
    )
    salt = pmod(xxhash64("serial"), ceil(col("count") / shard_pieces))
    return sharded_df.join(skewed_df, "shard", "left").select(
        *lengths_df.columns, xxhash64("shard", salt).alias("shard")
    )


def pack_pieces(
    pieces: DataFrame,
    config: BinPackingConfig = BinPackingConfig(),
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, preserving other columns.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed in parallel,
    longest piece first. Each shard is a representative sample of the lengths, so this is nearly as
    efficient as packing globally. The hash also breaks ties, so the grouping of pieces into sequences
    is independent of the cluster, although the sequence IDs are not. Duplicate rows are all packed.
    A length that is null, negative or above the sequence capacity raises an error.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by(
            [("length", "descending"), ("draw", "ascending"), ("serial", "ascending")]
        )
        lengths = ordered["length"].fill_null(-1).to_numpy()
        if lengths.min() < 0 or lengths.max() > config.tokens:
            raise ValueError(f"Every piece needs a length from 0 to {config.tokens}")
        bin_ids, offsets = pack_best_fit(lengths, config)
        return pa.table(
            {
                "serial": ordered["serial"],
                "sequence_id": ordered["serial"].take(bin_ids),
                "offset": offsets,
            }
        )

    rows_df = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed_df = materialize(
        rows_df.withColumn("serial", monotonically_increasing_id())
    )
    shards = _assign_shards(indexed_df, shard_pieces).groupBy("shard")
    assignments_df = shards.applyInArrow(
        pack_shard, "serial bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(assignments_df, "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
