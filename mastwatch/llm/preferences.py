"""Format conversation pairs for preference tuning as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from mastwatch.llm.encoding import ID_TYPE, Encoder
from mastwatch.llm.tasks import SharedModel, lengths_to_offsets, split_ranges_by_weight
from mastwatch.session import materialize

_BYTES_PER_STEP = 2 * 2**20
_TURNS_PER_PART = 4096
_SIDES = ("chosen", "rejected")
_PART_ID = ["conv_id", "part"]
_PAIR_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_prompt_turns": pa.int64(),
        "usable": pa.bool_(),
        **dict.fromkeys(("prompt", *_SIDES), pa.string()),
        **{f"{name}_ids": pa.list_(pa.int32()) for name in ("prompt", *_SIDES)},
        **{f"{side}_mask": pa.list_(pa.int8()) for side in _SIDES},
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``header``, text, then ``end_token``. The loss covers the text and end token of ``trained_roles``."""

    header: str = "<|{role}|>\n"
    end_token: str = "<|endoftext|>"
    trained_roles: tuple[str, ...] = ("assistant",)


def collect_turns(
    turns: DataFrame, output_col: str, turns_per_part: int = _TURNS_PER_PART
) -> DataFrame:
    """Collect turns into an ordered array ``output_col`` per ``conv_id`` and ``part``.

    Expects ``conv_id``, ``turn`` (zero-based), ``role`` and ``text``. Conversations longer than
    ``turns_per_part`` are split into parts to bound the row size. Turns are deduplicated by keeping
    the maximum by role and text. Rows with a null ``conv_id`` or ``turn`` are dropped.
    """
    valid_df = turns.where("conv_id IS NOT NULL AND turn IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "struct(role, text) AS said",
    )
    key_cols = ["conv_id", "turn"]
    duplicate_keys_df = materialize(
        valid_df.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
    )
    deduped_df = (
        valid_df.join(duplicate_keys_df, key_cols, "semi")
        .groupBy(*key_cols)
        .agg(F.max("said").alias("said"))
    )
    # Make part non-nullable so Spark adds no null filter to downstream joins and they can reuse this shuffle.
    part = expr(f"coalesce(turn div {turns_per_part}, 0) AS part")
    sorted_turns = sort_array(collect_list(struct("turn", "said"))).said.alias(
        output_col
    )
    return (
        valid_df.join(duplicate_keys_df, key_cols, "anti")
        .union(deduped_df)
        .groupBy("conv_id", part)
        .agg(sorted_turns)
    )


def pair_conversations(
    chosen: DataFrame, rejected: DataFrame, turns_per_part: int = _TURNS_PER_PART
) -> DataFrame:
    """Apply ``collect_turns`` to both tables and join them for ``format_preferences``. Turn numbering must match."""
    left, right = (
        collect_turns(turns, side, turns_per_part)
        for turns, side in zip((chosen, rejected), _SIDES)
    )
    return left.join(right, _PART_ID, "full")


def split_common_prompt(pairs: DataFrame) -> DataFrame:
    """Move the longest common prefix of the ``chosen`` and ``rejected`` turns into a ``prompt`` column."""
    fill_nulls = "turn -> struct(coalesce(turn.role, 'unknown') AS role, coalesce(turn.text, '') AS text)"
    side_exprs = (
        f"coalesce(transform({side}, {fill_nulls}), array()) AS {side}"
        for side in _SIDES
    )
    if "part" in pairs.columns:
        pairs = pairs.selectExpr(*_PART_ID, *side_exprs)
        parts = pairs.groupBy(*_PART_ID).agg(expr("max(chosen <> rejected) AS differs"))
        preceding_window = (
            Window.partitionBy("conv_id")
            .orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        pairs = pairs.join(
            parts.withColumn("forked", F.max("differs").over(preceding_window)).where(
                "forked"
            ),
            _PART_ID,
            "left",
        )
    else:
        pairs = pairs.selectExpr(
            "conv_id", "0L AS part", "false AS forked", *side_exprs
        )
    turns_equal = (
        "array_append(zip_with(chosen, rejected, (one, other) -> one <=> other), false)"
    )
    pairs = pairs.withColumn(
        "common", expr(f"if(forked, 0, int(array_position({turns_equal}, false)) - 1)")
    )
    completions = (
        f"slice({side}, common + 1, size({side})) AS {side}" for side in _SIDES
    )
    return pairs.selectExpr(
        *_PART_ID, "slice(chosen, 1, common) AS prompt", *completions
    )


def _encode_pairs(
    pairs: list[dict], encoder: Encoder, template: ChatTemplate
) -> pa.RecordBatch:
    """Tokenize pairs, encoding headers and texts separately so no token crosses a mask or prompt boundary."""
    sections = [
        (pair, name, pair[name]) for pair in pairs for name in ("prompt", *_SIDES)
    ]
    messages = [
        (template.header.format(role=turn["role"]), turn["text"])
        for _, _, turns in sections
        for turn in turns
    ]
    fragments = pa.array(
        [fragment for turn in messages for fragment in turn], pa.large_string()
    )
    texts = iter(messages)
    encoded = iter(encoder.encode(fragments).to_pylist())
    end_token_bytes = np.array([encoder.id_of(template.end_token)], ID_TYPE).tobytes()
    for pair, name, turns in sections:
        if name == "prompt":
            pair["n_prompt_turns"] = len(turns)
        ids = [
            segment
            for _ in turns
            for segment in (next(encoded), next(encoded) + end_token_bytes)
        ]
        loss_mask = np.array(
            [(False, turn["role"] in template.trained_roles) for turn in turns], np.int8
        )
        pair[name] = "".join("".join(next(texts)) + template.end_token for _ in turns)
        pair[f"{name}_ids"] = np.frombuffer(b"".join(ids), ID_TYPE).astype(np.int32)
        pair[f"{name}_mask"] = np.repeat(
            loss_mask.ravel(), [len(segment) // ID_TYPE.itemsize for segment in ids]
        )
    for pair in pairs:
        pair["usable"] = all(pair[f"{side}_mask"].any() for side in _SIDES)
    return pa.RecordBatch.from_pylist(pairs, _PAIR_SCHEMA)


def format_preferences(
    pairs: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build training rows from ``conv_id`` and the ``chosen`` and ``rejected`` arrays of (``role``, ``text``) structs.

    The longest common prefix of turns is rendered once, as ``prompt`` and ``prompt_ids``. The rest of
    each side is a completion, with ``<side>_ids`` and a ``<side>_mask`` of the same length that is 1
    where the loss applies. A row is ``usable`` if both masks contain a 1, which excludes pairs with
    identical sides or a null side. A literal end token inside a text is encoded as plain text. Null
    text defaults to an empty string, and a null role to ``unknown``.

    Without a ``part`` column, rows are formatted independently, so IDs may be null or duplicated. With
    one (see ``collect_turns``), the prompt can span parts, and concatenating each column across parts
    reconstructs the full conversation.
    """
    encoder = SharedModel(
        pairs.sparkSession, Encoder(tokenizer_path, plain_specials=True)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_weight(
                lengths_to_offsets(batch["n_bytes"].to_numpy()), _BYTES_PER_STEP
            ):
                yield _encode_pairs(
                    batch[start:end].to_pylist(), encoder.get(), template
                )

    n_bytes = expr(
        "octet_length(concat_ws(' ', prompt.text, chosen.text, rejected.text))"
    )
    return (
        split_common_prompt(pairs)
        .withColumn("n_bytes", n_bytes)
        .mapInArrow(encode_batches, from_arrow_schema(_PAIR_SCHEMA))
    )
