"""Test line filters and base quality metrics against hand-computed values and the reference SQL."""

import re

from mastwatch.llm import definitions, plans
from mastwatch.llm.quality import QualityRules, assess_quality, clean_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_sql,
    read_stored_rows,
    write_table,
)
from tests.support import assert_rows_equal, make_dataframe, to_tuples

EIGHT_WORDS = "a b c d e f g h"


def test_quality_report_matches_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "go " * 8,
        "go " * 9,
        f"{EIGHT_WORDS} x {EIGHT_WORDS} i",
        generate_prose(1, 60_000) + " " + generate_prose(1, 100),
    ]
    for data_dir in (
        sample_dir,
        write_table(
            tmp_path, "documents", [*enumerate(texts), (None, "x"), (4, "one")]
        ),
    ):
        actual_df = plans.quality_report(spark, data_dir)
        expected = run_sql(data_dir, definitions.QUALITY_REPORT_SQL)
        assert actual_df.columns == expected.column_names
        assert_rows_equal(actual_df, to_tuples(expected))


def test_words_in_repeated_ngrams_are_counted_once(spark):
    texts = [
        "go " * 8,
        "go " * 9,
        f"{EIGHT_WORDS} x {EIGHT_WORDS}",
        f"{EIGHT_WORDS} i y\n{EIGHT_WORDS} i z",
        f"{EIGHT_WORDS} x {EIGHT_WORDS.upper()}",
    ]
    assessed_df = assess_quality(documents(spark, texts))
    assert_rows_equal(
        assessed_df.select("doc_id", "n_repeat_words"), enumerate([0, 9, 16, 18, 0])
    )


def test_line_filters_remove_matching_lines_and_preserve_prose(spark):
    valid_lines = [
        generate_prose(2, 100),
        "",
        'She said: "Costs rose by 5% | a record for the region and the year."',
    ]
    invalid_lines = [
        "Home | News | Contact.",
        "» Read more »",
        "© All Rights Reserved.",
        "no end",
        "A!! B!! C!!",
        "#$% a.",
    ]
    row = assess_quality(
        documents(
            spark, ["\n".join([*invalid_lines[:3], *valid_lines, *invalid_lines[3:]])]
        )
    ).first()
    assert row.clean_text == "\n".join(valid_lines) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 3)


def test_drops_document_when_removed_fraction_exceeds_threshold(spark):
    line = generate_prose(3, 30, line_words=30)
    docs_df = documents(
        spark, [f"{line}\n{'x' * len(line)}", f"{line}\n{'x' * (len(line) + 1)}"]
    )
    assert_rows_equal(
        assess_quality(docs_df).select("doc_id", "base_failed", "kept"),
        [(0, False, True), (1, False, False)],
    )
    lenient_rules = QualityRules(
        max_lost_share=0.6, navigation_labels=(), boilerplate_phrases=()
    )
    assert clean_documents(docs_df, lenient_rules).count() == 2


def test_cleaning_preserves_extra_columns_with_conflicting_names(spark):
    text = generate_prose(4, 50)
    rows = [
        (1, f"menu\n{text}", 0, "mine", "x"),
        (None, text, None, None, "y"),
        (2, None, 0, "gone", "z"),
    ] * 2
    docs_df = make_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, n_chars int, kept string, document string",
    )
    assert_rows_equal(
        clean_documents(docs_df),
        [(1, text, len(text), "mine", "x"), (None, text, None, None, "y")] * 2,
    )
    assert (
        assess_quality(docs_df.withColumnRenamed("document", "a.b"))
        .filter("kept")
        .count()
        == 4
    )
    assert clean_documents(docs_df.filter("false")).columns == docs_df.columns


def test_quality_report_matches_labels_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    report_df = plans.quality_report(spark, sample_dir)
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in report_df.filter("!base_failed").collect()
        if row.doc_id in labels
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
