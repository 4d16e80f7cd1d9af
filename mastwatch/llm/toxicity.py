"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Abusive content is usually a few words in otherwise ordinary text, so neighbours over the full vocabulary
would only match on topic. The vocabulary is therefore limited to words associated with the toxic label,
selected by a likelihood-ratio test (Dunning, 1993). Document frequencies come from the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mastwatch.llm.block_max import BlockMaxIndex, SparseVector
from mastwatch.llm.calibration import Calibration, fit_calibration
from mastwatch.llm.columns import with_struct_fields
from mastwatch.llm.near_duplicates import find_near_duplicates
from mastwatch.llm.sketches import SimilarityRule
from mastwatch.llm.tasks import SharedModel, map_texts
from mastwatch.session import MaterializationScope

_NUM_FOLDS = 4
_NEAR_DUPLICATE_RULE = SimilarityRule(shingle_words=2)
_NEIGHBOUR_TYPE = pa.struct(
    {"example_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.bool_()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "predicted": pa.int32(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` caps the model size, as it is built on the driver and broadcast.

    If there are more labels, examples are sampled by a hash of their id. A word enters the vocabulary
    if most examples containing it are toxic and its G statistic is at least ``min_evidence``. Near-duplicates
    are not independent observations, so those with the same label count once during term selection.
    """

    max_examples: int = 20_000
    min_evidence: float = 12.0
    neighbours: int = 15


class Example(NamedTuple):
    example_id: int
    toxic: bool
    fold: int
    counts: Mapping[str, int]


class KnnIndex:
    """An index of labelled examples as L2-normalized TF-IDF vectors over the terms in ``idf``."""

    def __init__(
        self, examples: Sequence[Example], idf: Mapping[str, float], neighbours: int
    ):
        self.terms = {term: term_id for term_id, term in enumerate(idf)}
        self._idf = np.array(list(idf.values()))
        self._neighbours = neighbours
        self._ids = np.array([example.example_id for example in examples], np.int64)
        self._toxic = np.array([example.toxic for example in examples], bool)
        self._index = BlockMaxIndex(
            [self._vector(example.counts) for example in examples], len(idf)
        )

    def _vector(self, term_counts: Mapping[str, int]) -> SparseVector:
        entries = sorted(
            (self.terms[term], count)
            for term, count in term_counts.items()
            if term in self.terms
        )
        term_ids, frequencies = np.array(entries, np.int64).reshape(-1, 2).T
        weights = (1 + np.log(frequencies)) * self._idf[term_ids]
        return SparseVector(term_ids, weights / np.linalg.norm(weights))

    def vote(
        self, term_counts: Mapping[str, int]
    ) -> tuple[float, list[tuple[int, float, bool]]]:
        """Return the weighted fraction of toxic votes and the nearest neighbours.

        Votes are weighted by squared cosine similarity. A single term can match perfectly by chance, while a text
        with many terms matches no example closely. To compensate, (2 / number of terms) ** 2 is added to the denominator.
        """
        if self.terms.keys().isdisjoint(term_counts):
            return 0.0, []
        query = self._vector(term_counts)
        indices, similarities = self._index.nearest(query, self._neighbours)
        weights = similarities**2
        is_toxic = self._toxic[indices]
        neighbours = list(
            zip(self._ids[indices].tolist(), similarities.tolist(), is_toxic.tolist())
        )
        return (
            weights[is_toxic].sum() / (weights.sum() + (2 / len(query.terms)) ** 2),
            neighbours,
        )


class ToxicityModel(NamedTuple):
    voters: KnnIndex
    calibration: Calibration


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _extract_term_occurrences(terms: Iterable[str]) -> Column:
    """Return the words in ``text`` that appear in ``terms``, keeping duplicates."""
    vocabulary = sorted(terms)
    return F.filter(_extract_words(), lambda word: word.isin(vocabulary))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts, with ``example_id`` and ``toxic`` columns."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    hash_ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS toxic"))
        .orderBy(xxhash64("doc_id"))
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(hash_ordered_labels.limit(max_examples)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(expr("bigint(min(doc_id)) AS example_id"), F.max("toxic").alias("toxic"))
    )


def _group_near_duplicates(
    examples: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Add a ``group_id`` and ``fold`` shared by near-duplicates: texts with the same word set or similar bigrams."""
    word_set_hash = xxhash64(sort_array(array_distinct(_extract_words()))).alias(
        "word_set"
    )
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS)).alias("fold")
    keyed_examples = scope.table(examples.select("example_id", word_set_hash, fold))
    representatives = keyed_examples.groupBy("word_set").agg(
        F.min("example_id").alias("doc_id")
    )
    texts = examples.select(
        col("example_id").alias("doc_id"),
        concat_ws(" ", _extract_words()).alias("text"),
    )
    components = find_near_duplicates(
        texts.join(broadcast(representatives), "doc_id", "semi"), _NEAR_DUPLICATE_RULE
    )
    groups = (
        keyed_examples.join(broadcast(representatives), "word_set")
        .join(broadcast(components), "doc_id")
        .selectExpr("example_id", "component_id AS group_id")
        .join(
            broadcast(keyed_examples.selectExpr("example_id AS group_id", "fold")),
            "group_id",
        )
    )
    return examples.join(broadcast(scope.table(groups)), "example_id")


def _g_statistic(
    toxic_count: Column, clean_count: Column, total_toxic: int, total_clean: int
) -> Column:
    """Compute the G-test statistic for a word from the number of toxic and clean examples containing it."""

    def entropy(*counts: Column) -> Column:
        *cell_terms, total_term = (
            count * log(greatest(count, lit(1))) for count in (*counts, sum(counts))
        )
        return total_term - sum(cell_terms)

    with_word = entropy(toxic_count, clean_count)
    without_word = entropy(total_toxic - toxic_count, total_clean - clean_count)
    return 2 * (entropy(lit(total_toxic), lit(total_clean)) - with_word - without_word)


def _select_terms(
    examples: DataFrame, settings: ToxicitySettings, scope: MaterializationScope
) -> list[list[str]]:
    """Return one vocabulary per fold, selected with that fold held out, followed by one selected from all examples."""
    count_exprs = [
        count_if(expr(f"toxic = {is_toxic} AND fold <> {held_out_fold}")).alias(
            f"{name}_{held_out_fold}"
        )
        for held_out_fold in range(_NUM_FOLDS + 1)
        for name, is_toxic in (("toxic", True), ("clean", False))
    ]
    dedup_keys = ("group_id", "toxic", "fold")
    totals = examples.select(*dedup_keys).distinct().agg(*count_exprs).first()
    group_terms = examples.select(
        *dedup_keys, explode(array_distinct(_extract_words())).alias("term")
    ).distinct()
    term_counts = scope.table(
        group_terms.groupBy("term").agg(*count_exprs).filter(f"toxic_{_NUM_FOLDS} > 1")
    )

    def select_fold_terms(held_out_fold: int) -> DataFrame:
        toxic_col = f"toxic_{held_out_fold}"
        clean_col = f"clean_{held_out_fold}"
        scored = term_counts.withColumn(
            "evidence",
            _g_statistic(
                col(toxic_col), col(clean_col), totals[toxic_col], totals[clean_col]
            ),
        )
        is_mostly_toxic = col(toxic_col) > col(clean_col) * max(
            1, totals[toxic_col] / max(totals[clean_col], 1)
        )
        significant_terms = scored.filter(
            is_mostly_toxic & (col("evidence") >= settings.min_evidence)
        )
        return significant_terms.select(lit(held_out_fold), "term")

    selected_terms = reduce(
        DataFrame.union, map(select_fold_terms, range(_NUM_FOLDS + 1))
    ).collect()
    return [
        sorted(term for fold, term in selected_terms if fold == held_out_fold)
        for held_out_fold in range(_NUM_FOLDS + 1)
    ]


def _compute_idf(
    docs: DataFrame, terms: set[str], occurrences: Column
) -> dict[str, float]:
    # Append an empty sentinel term to every document to get the document count in the same pass.
    doc_terms = array_append(coalesce(array_distinct(occurrences), array()), "")
    doc_frequencies = dict(
        docs.select(explode(doc_terms).alias("term")).groupBy("term").count().collect()
    )
    return {
        term: 1 + np.log((1 + doc_frequencies[""]) / (1 + doc_frequencies[term]))
        for term in terms
    }


def _count_terms(examples: DataFrame, occurrences: Column) -> list[Example]:
    term_counts = (
        examples.withColumn("term", explode_outer(occurrences))
        .groupBy(*Example._fields[:3], "term")
        .count()
    )
    entries = collect_list(when(col("term").isNotNull(), struct("term", "count")))
    counts_by_example = term_counts.groupBy(*Example._fields[:3]).agg(
        map_from_entries(entries)
    )
    return sorted(
        map(Example._make, counts_by_example.collect()),
        key=lambda example: example.example_id,
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Build a k-NN index of the documents in ``labels`` (``doc_id``, ``toxic``) and calibrate its scores.

    Calibration uses out-of-fold scores: an example's fold, which also contains its near-duplicates, is
    excluded from both the index and term selection. Null labels and labels without a document are ignored.
    Duplicate ids or texts are merged into one example, which is toxic if any of its labels is. If there
    are no toxic examples, every score is 0.
    """
    with MaterializationScope(docs.sparkSession) as scope:
        sample = _group_near_duplicates(
            scope.table(_sample_examples(docs, labels, settings.max_examples)), scope
        )
        vocabularies = _select_terms(sample, settings, scope)
        terms = set().union(*vocabularies)
        occurrences = _extract_term_occurrences(terms)
        examples = _count_terms(sample, occurrences)
    idf = _compute_idf(docs, terms, occurrences)
    knn_indexes = [
        KnnIndex(
            [e for e in examples if e.fold != held_out_fold],
            {term: idf[term] for term in vocabulary},
            settings.neighbours,
        )
        for held_out_fold, vocabulary in enumerate(vocabularies)
    ]
    is_toxic = np.array([example.toxic for example in examples], bool)
    raw_scores = np.array(
        [knn_indexes[example.fold].vote(example.counts)[0] for example in examples]
    )
    return ToxicityModel(
        knn_indexes[-1],
        (
            fit_calibration(raw_scores, is_toxic)
            if is_toxic.any()
            else Calibration(0.0, -np.inf)
        ),
    )


def _score_batch(model: ToxicityModel, top_n: int, occurrences: pa.Array) -> pa.Array:
    rows = []
    for words in occurrences.to_pylist():
        term_counts = Counter(words.split())
        raw_score, neighbours = model.voters.vote(term_counts)
        score = float(model.calibration.probability(raw_score))
        rows.append(
            (
                score,
                int(score >= 0.5),
                [term for term, _ in term_counts.most_common(top_n)],
                neighbours[:top_n],
            )
        )
    return pa.array(rows, _PREDICTION_TYPE)


def score_toxicity(docs: DataFrame, model: ToxicityModel, top_n: int = 3) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is toxic, and ``predicted``, 1 if ``score`` >= 0.5.

    Predictions are explained by the ``top_n`` most frequent ``terms`` and nearest ``neighbours``, with
    similarity ties broken by ascending id. Null or empty text scores the same as text with no vocabulary terms.
    Each row is scored independently on its text, without a shuffle, so ids may be null or duplicated.
    """
    shared_model = SharedModel(docs.sparkSession, model)
    occurrences = concat_ws(" ", _extract_term_occurrences(model.voters.terms))
    return with_struct_fields(
        docs,
        map_texts(
            lambda batch: _score_batch(shared_model.get(), top_n, batch),
            _PREDICTION_TYPE,
            occurrences,
        ),
    )
