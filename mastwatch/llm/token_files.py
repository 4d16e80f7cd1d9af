"""Read and write a corpus as flat files of token ids that a training job can memory-map.

A folder contains numbered shards in ascending ``doc_id`` order. All integers are little-endian.

- ``shard-N.bin``: the token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``shard-N.idx``: one ``INDEX_TYPE`` record per document, with its 64-bit token offset in the shard.
- ``manifest``: a Parquet table with one row per shard, where ``base`` is the token count of all earlier
  shards. It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from mastwatch.llm.encoding import ID_TYPE, Encoder
from mastwatch.llm.storage import create_file, read_file, require_empty
from mastwatch.llm.tasks import (
    SharedModel,
    from_raw_bytes,
    to_raw_bytes,
    iter_text_slices,
    sanitize_text,
    split_ranges_by_weight,
)

INDEX_TYPE = np.dtype([("offset", "<u8"), ("doc_id", "<i8"), ("has_id", "<u8")])

_SHARD_SCHEMA = "name string, id_type string, n_documents bigint, n_tokens bigint"
_SHARD_TOKENS = 2**27
_IDS_PER_BATCH = 2**21


class _ShardChunk(NamedTuple):
    """Consecutive documents from one shard. ``starts`` holds each document's offset in ``tokens``."""

    shard: int
    doc_ids: pa.Array
    starts: np.ndarray
    tokens: np.ndarray


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, shard_tokens: int
) -> Iterator[_ShardChunk]:
    """Encode a partition in order, starting a new shard at the first document boundary every ``shard_tokens`` tokens."""
    n_tokens = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"]):
            data, byte_offsets = to_raw_bytes(encoder.encode(texts, eos_id))
            tokens = data.view(ID_TYPE)
            token_offsets = byte_offsets // ID_TYPE.itemsize
            shards, first_indices = np.unique(
                (n_tokens + token_offsets[:-1]) // shard_tokens, return_index=True
            )
            for shard, first, end in zip(
                shards, first_indices, [*first_indices[1:], len(texts)]
            ):
                starts = token_offsets[first:end] - token_offsets[first]
                yield _ShardChunk(
                    shard,
                    doc_ids[first:end],
                    starts,
                    tokens[token_offsets[first] : token_offsets[end]],
                )
            n_tokens = n_tokens + len(tokens)
            doc_ids = doc_ids[len(texts) :]


def _write_shard(
    folder: str, id_type: str, shard: int, chunks: Iterator[_ShardChunk]
) -> pa.RecordBatch:
    # Names sort in corpus order and are unique per task attempt, so a manifest row never mixes files from two attempts.
    name = f"shard-{TaskContext.get().partitionId():08d}-{shard:012d}-{uuid.uuid4().hex[:8]}"
    n_documents = n_tokens = 0
    with create_file(f"{folder}/{name}.bin") as token_file, create_file(
        f"{folder}/{name}.idx"
    ) as index_file:
        for chunk in chunks:
            entries = np.zeros(len(chunk.doc_ids), INDEX_TYPE)
            entries["offset"] = n_tokens + chunk.starts
            entries["doc_id"] = chunk.doc_ids.fill_null(0).to_numpy()
            entries["has_id"] = chunk.doc_ids.is_valid().to_numpy(False)
            index_file.write(entries.tobytes())
            token_file.write(chunk.tokens.astype(id_type))
            n_documents, n_tokens = n_documents + len(entries), n_tokens + len(
                chunk.tokens
            )
    return pa.record_batch(
        {
            "name": [name],
            "id_type": [id_type],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shards: int | None = None,
    shard_tokens: int = _SHARD_TOKENS,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids to a new ``folder`` accessible to all executors.

    A null or empty text is encoded as just ``eos_id``. Every row is written: null ids sort first, and rows
    with duplicate ids are ordered by text hash and may span shards. The texts are shuffled once, into
    ``shards`` range partitions (chosen by Spark by default). Large partitions are split further, so a
    shard holds at most ``shard_tokens`` tokens plus the remainder of its last document. Shards are written
    independently; only their metadata goes through a single task to compute the prefix sums.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path)
    require_empty(spark, folder)
    shared_encoder = SharedModel(spark, encoder)
    id_type = "<u2" if max(encoder.largest_id(), eos_id) < 2**16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(
            _encode_chunks(batches, shared_encoder.get(), eos_id, shard_tokens),
            lambda chunk: chunk.shard,
        ):
            yield _write_shard(folder, id_type, shard, chunks)

    keyed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS salt",
    )
    sort_keys = ("doc_id", "tie", "salt")
    partitioned_df = (
        keyed_df.repartitionByRange(shards, *sort_keys)
        if shards
        else keyed_df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_text().alias("text")
    )
    window = Window.orderBy("name")
    position_cols = {
        "shard": row_number().over(window) - 1,
        "base": F.sum("n_tokens").over(window) - col("n_tokens"),
    }
    sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA).withColumns(
        position_cols
    ).write.parquet(f"{folder}/manifest")


def memmap_shard(folder: str, name: str, id_type: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and index of a shard listed in the manifest, as read-only arrays backed by its files."""
    tokens = read_file(f"{folder}/{name}.bin")
    index = read_file(f"{folder}/{name}.idx")
    return np.frombuffer(tokens, id_type), np.frombuffer(index, INDEX_TYPE)


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        tokens, index = memmap_shard(folder, shard["name"], shard["id_type"])
        if (len(tokens), len(index)) != (shard["n_tokens"], shard["n_documents"]):
            raise ValueError(
                f"{folder}/{shard['name']} does not have the size that its manifest states"
            )
        offsets = np.append(index["offset"].astype(np.int64), len(tokens))
        for first, end in split_ranges_by_weight(offsets, _IDS_PER_BATCH):
            entries = index[first:end]
            batch_offsets = offsets[first : end + 1]
            ids = tokens[batch_offsets[0] : batch_offsets[-1]].astype(ID_TYPE)
            token_ids = from_raw_bytes(
                pa.large_binary(),
                ids,
                (batch_offsets - batch_offsets[0]) * ID_TYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(entries["doc_id"], mask=entries["has_id"] == 0),
                    "start": shard["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "token_ids": token_ids.cast(pa.binary()),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``."""
    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(_read_shards, folder), schema
    )
