"""Corpus pipeline: clean, deduplicate, decontaminate and redact raw documents, then pack training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except
the last preserves the input columns, regardless of their names or null values. Empty input produces
empty output at every stage, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.llm.decontamination import drop_contaminated
from mastwatch.llm.encoding import resolve_tokenizer_path
from mastwatch.llm.near_duplicates import drop_near_duplicates
from mastwatch.llm.packing import tokenize_into_pieces, pack_pieces
from mastwatch.llm.plans import BYTE_VOCABULARY, PACKING_END_ID, read_table
from mastwatch.llm.quality import clean_documents
from mastwatch.llm.secret_scan import (
    redact_secrets,
    bootstrap_labelled_findings,
    train_detector,
)
from mastwatch.session import MaterializationScope, materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, too short, too repetitive or mostly low quality.

    Empty text counts as too short. Rows are evaluated independently, so duplicates and null ids are retained.
    """
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Among rows that share an id, the one with the greatest text value is kept. Null and empty texts
    never match other documents, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Rows are evaluated independently, so duplicates are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, including duplicates, and null text stays null."""
    return redact_secrets(docs, train_detector(bootstrap_labelled_findings(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 2,048 tokens.

    Null or empty text yields one piece with only the end token. Duplicates are all packed; other columns are dropped.
    """
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(BYTE_VOCABULARY), PACKING_END_ID
    )
    return pack_pieces(pieces).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with MaterializationScope(spark) as scope:
        for stage in filter_stages:
            docs = scope.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
