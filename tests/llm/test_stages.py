"""Test each pipeline stage in isolation, on rows that upstream stages would normally filter out."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES
from mastwatch.llm.plans import read_table
from mastwatch.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, library_ids, generate_prose, write_table
from tests.support import assert_rows_equal

# Names that collide with the operators' internal columns and lambda variables, or that need quoting.
CONFLICTING_COLUMNS = (
    "kept",
    "COUNT",
    "row",
    "document",
    "matches",
    "key",
    "redacted",
    "clean_text",
    "leader",
    "fingerprint",
    "ids",
    "piece",
    "length",
    "offset",
    "serial",
    "value",
    "kind",
    "it",
    "x",
    "a.b",
    "back`tick",
)
SCHEMA = "text string, doc_id bigint, n_chars bigint, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)
ITEM = generate_prose(100, 40)
PLAIN = generate_prose(1, 200)
LONG = generate_prose(2, 150_000)
# The password is fake.
SECRET_TEXT = f"{generate_prose(3, 50)}\nUse password=hunter2abc now."

EDGE_CASE_ROWS = list(enumerate(EDGE_CASE_TEXTS, 100))
NULL_AGAIN = (99, None)
NEAR_COPY = (2**63 - 1, PLAIN + " More.")
REPEATED = (3, generate_prose(4, 60))
QUOTING = (4, f"{LONG}\n{ITEM}")
LEAKING = (5, SECRET_TEXT)
PROSE_ROWS = [
    (-(2**63), PLAIN),
    NEAR_COPY,
    REPEATED,
    REPEATED,
    QUOTING,
    LEAKING,
    (None, PLAIN),
    (None, PLAIN),
]
ROWS = [*PROSE_ROWS, *EDGE_CASE_ROWS, NULL_AGAIN, (None, None)]


def make_wide_row(doc_id, text, n_chars=None):
    return (
        text,
        doc_id,
        n_chars,
        *(
            name if index % 2 else None
            for index, name in enumerate(CONFLICTING_COLUMNS)
        ),
    )


def rows_without(*excluded_rows):
    return list((Counter(ROWS) - Counter(excluded_rows)).elements())


REDACTED_TEXT = SECRET_TEXT.replace("password=hunter2abc", "[REDACTED]")
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": PROSE_ROWS,
    "near_duplicates": rows_without(NEAR_COPY, REPEATED),
    "decontamination": rows_without(QUOTING),
    "secret_scan": [*rows_without(LEAKING), (5, REDACTED_TEXT, len(REDACTED_TEXT))],
}


def apply_stage(spark, data_dir, stage_name, rows):
    write_table(
        data_dir,
        "benchmark",
        [(1, ITEM), (2, None), (None, "")],
        "item_id bigint, text string",
    )
    write_table(data_dir, "documents", [make_wide_row(*row) for row in rows], SCHEMA)
    docs_df = read_table(spark, str(data_dir))
    return docs_df, materialize(dict(STAGES)[stage_name](spark, docs_df, str(data_dir)))


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_filter_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name):
    docs_df, result_df = apply_stage(spark, tmp_path, name, ROWS)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        result_df, [make_wide_row(*row) for row in EXPECTED_ROWS_BY_STAGE[name]]
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, tmp_path):
    segments = (
        apply_stage(spark, tmp_path, "packing", ROWS)[1].orderBy("offset").collect()
    )
    remaining_tokens = Counter()
    sequence_lengths = Counter()
    for doc_id, text in ROWS:
        remaining_tokens[doc_id] += len(library_ids(text)) + 1
    for segment in segments:
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
        remaining_tokens[segment.doc_id] -= segment.length
    assert not any(remaining_tokens.values()) and max(sequence_lengths.values()) == 2048


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_input(spark, tmp_path, name):
    docs_df, result_df = apply_stage(spark, tmp_path, name, [])
    assert result_df.collect() == [] and (
        name not in EXPECTED_ROWS_BY_STAGE or result_df.dtypes == docs_df.dtypes
    )
