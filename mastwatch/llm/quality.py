"""Quality filtering: remove lines that violate a rule, then reject documents with too much text removed.

All checks are row-level Spark expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mastwatch.llm.columns import filter_by_verdict, let, with_struct_fields

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
# A line of prose ends with one of these marks, optionally followed by closing quotes, brackets or whitespace.
_SENTENCE_ENDS = ".!?:;…。！？؟।"
_CLOSING_CHARS = "\"')]”’»」』 \t\v\f\r"
_MENU_SEPARATORS = ("|", "•", "·", "›", "→", " > ")
_REPEAT_WINDOW = 8
_LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "share",
    "contact us",
    "about us",
)
# Phrases from legal footers and site notices, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_line_symbol_share: float = 0.1
    max_line_shouts: int = 2
    min_chars_per_menu_item: int = 25
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def _build_phrase_regex(phrases: tuple[str, ...]) -> str:
    return f"(?iu)(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _first_violated_rule(line: Column, length: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line violates, or null."""
    has_separator = reduce(or_, map(line.contains, _MENU_SEPARATORS))
    n_menu_items = regexp_count(line, lit(_build_phrase_regex(_MENU_SEPARATORS))) + 1
    is_menu = has_separator & (length < n_menu_items * rules.min_chars_per_menu_item)
    is_navigation = is_menu | line.rlike(
        rf"^\W*+{_build_phrase_regex(rules.navigation_labels)}\W*+$"
    )
    phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    is_boilerplate = (length <= rules.max_boilerplate_chars) & let(
        lower(line),
        lambda lowercased: exists(phrases, lambda phrase: lowercased.contains(phrase)),
    )
    has_bad_punctuation = (
        ~substring(rtrim(line, lit(_CLOSING_CHARS)), -1, 1).isin(*_SENTENCE_ENDS)
        | (regexp_count(line, lit(_SYMBOL)) > length * rules.max_line_symbol_share)
        | (regexp_count(line, lit("[!?]{2,}")) > rules.max_line_shouts)
    )
    return (
        when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(has_bad_punctuation, "punctuation")
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    has_word = line.rlike(f"[^{_SPACE}]").alias("has_word")
    line_stats = struct(line.alias("text"), F.length(line).alias("length"), has_word)
    return let(
        line_stats,
        lambda stats: stats.withField(
            "broken",
            when(stats.has_word, _first_violated_rule(line, stats.length, rules)),
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. Sorting makes duplicates adjacent."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda window, i: (window.words == get(ordered, i - 1).words)
            | (window.words == get(ordered, i + 1).words),
        )

    indexed_windows = transform(
        windows, lambda words, i: struct(words.alias("words"), i.alias("start"))
    )
    return sort_array(let(sort_array(indexed_windows), keep_duplicates).start)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words by recursive doubling. ``width`` must be a power of two."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted_hashes = F.slice(half_hashes, width // 2 + 1, size(half_hashes))
        return zip_with(
            half_hashes, shifted_hashes, lambda left, right: xxhash64(left, right)
        )

    return let(_window_hashes(words, width // 2), combine_halves)


def _count_repeat_words(words: Column) -> Column:
    """Count the words in repeated n-grams. A cheap hash check avoids building the n-gram strings for most texts."""
    may_repeat = size(array_distinct(_window_hashes(words, _REPEAT_WINDOW))) < size(
        words
    )
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    windows = transform(
        starts,
        lambda i: concat_ws(
            " ", *(words[i + offset] for offset in range(_REPEAT_WINDOW))
        ),
    )
    n_covered = let(let(windows, _find_repeated_window_starts), _count_covered_words)
    return when((size(words) > _REPEAT_WINDOW) & may_repeat, n_covered).otherwise(0)


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return aggregate(selected_lines, lit(0), lambda acc, line: acc + line.length)

    non_blank_lines = F.filter(lines, lambda line: line.has_word)
    counts = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(non_blank_lines)
        - size(array_distinct(non_blank_lines.text)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": size(non_blank_lines),
        **{
            f"n_{rule}_lines": size(lines) - size(array_remove(lines.broken, rule))
            for rule in _LINE_RULES
        },
    }
    removed_chars = count_chars(F.filter(lines, lambda line: line.broken.isNotNull()))
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        (removed_chars / greatest(count_chars(non_blank_lines), lit(1))).alias(
            "lost_share"
        ),
        concat_ws("\n", F.filter(lines, lambda line: line.broken.isNull()).text).alias(
            "clean_text"
        ),
    )


def _evaluate_document(rules: QualityRules) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        failed = (metrics.n_words < rules.min_words) | (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics.lost_share <= rules.max_lost_share)
        )

    text = coalesce("text", lit(""))
    parsed_doc = struct(
        regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0).alias("words"),
        transform(split(text, "\n"), lambda line: _evaluate_line(line, rules)).alias(
            "lines"
        ),
    )
    return let(
        let(parsed_doc, lambda doc: _compute_metrics(text, doc.words, doc.lines)),
        apply_thresholds,
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    A line is removed if it is *navigation* (a menu of short items, or a link label), *boilerplate*
    (a short line with a stock phrase) or fails the *punctuation* check (no terminal punctuation, too
    many symbols, or too many runs such as ``!!``). It is counted in ``n_<rule>_lines`` for the first rule
    it violates. Blank lines are preserved but not counted. ``lost_share`` is the fraction of characters
    removed from the non-blank lines.

    The base metrics are computed on the raw text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated 8-gram).
    ``base_failed`` flags documents with too few words or too much repetition.

    Null text is treated as empty and therefore rejected. Each row is evaluated independently on its
    full text, so IDs may be null or duplicated.
    """
    return with_struct_fields(docs, _evaluate_document(rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with cleaned text and the same columns as ``docs``."""
    return filter_by_verdict(
        docs, _evaluate_document(rules), keep="kept", new_text="clean_text"
    )
