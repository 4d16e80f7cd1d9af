"""Pipelines that run each corpus operator with production settings on a full table in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, crc32, expr, sha2

from mastwatch.llm.decontamination import find_contamination
from mastwatch.llm.encoding import resolve_tokenizer_path
from mastwatch.llm.near_duplicates import find_near_duplicates
from mastwatch.llm.packing import tokenize_into_pieces, pack_pieces
from mastwatch.llm.quality import assess_quality
from mastwatch.llm.secret_candidates import LEARNED, RULES
from mastwatch.llm.secret_scan import (
    format_spans,
    scan_secrets,
    bootstrap_labelled_findings,
    train_detector,
)
from mastwatch.llm.sketches import SimilarityRule
from mastwatch.llm.token_counts import count_tokens
from mastwatch.llm.token_files import read_token_files, write_token_files
from mastwatch.llm.toxicity import fit_toxicity, score_toxicity
from mastwatch.llm.warc import assemble_captures, read_records, write_archives
from mastwatch.session import work_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_END_ID = 0
STORAGE_END_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir).select("doc_id", "text")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and line metrics, removed line counts, and quality filter result."""
    quality_df = assess_quality(_read_texts(spark, data_dir)).drop("text", "clean_text")
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those that exceed a 4,096-token context window."""
    return count_tokens(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir),
    ).drop("text")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location, length and checksum."""
    output_dir = work_folder(spark)
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
        STORAGE_END_ID,
    )
    return _with_checksum(read_token_files(spark, output_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC transactions and read back each capture, resolving revisits to the original payload."""
    output_dir = work_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return assemble_captures(
        read_records(spark, output_dir).drop("payload")
    ).selectExpr(
        "bigint(get_json_object(metadata.text, '$.page_id')) AS page_id",
        "coalesce(original.response.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.response.payload_sha1, response.payload_sha1) AS payload_digest",
        "response.record_type AS record_type",
        "bigint(get_json_object(original.metadata.text, '$.page_id')) AS refers_to",
        "struct(capture_id, response.target_uri, request.http_head AS request, response.http_head) AS capture",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence. About 20% of IDs are ``held_out``; their labels are not used."""
    docs = _read_texts(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 5 = 0 AS held_out")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs.select("doc_id", held_out, "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityRule(shingle_words=2)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's sequence ID and offset."""
    pieces = tokenize_into_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
        PACKING_END_ID,
    )
    return pack_pieces(_with_checksum(pieces))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and their positions."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select("doc_id", "contaminated", "n_items", "matches")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's finding counts by kind, a digest of rule matches, all spans, and the top model score."""
    docs = _read_texts(spark, data_dir)
    scanned_df = scan_secrets(docs, train_detector(bootstrap_labelled_findings(docs)))
    counts = {
        kind: expr(f"bigint(size(filter(findings, it -> it.kind = '{kind}')))")
        for kind in (*RULES, LEARNED)
    }
    return scanned_df.select(
        "doc_id",
        *(counts[kind].alias(f"n_{kind}") for kind in RULES),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding.kind != LEARNED)),
            256,
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        counts[LEARNED].alias(f"n_{LEARNED}"),
        array_max("findings.score").alias("top_score"),
    )
