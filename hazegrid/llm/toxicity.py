"""Toxicity scoring by k-nearest-neighbour search over labelled examples.

Texts are encoded as L2-normalized TF-IDF vectors over the vocabulary of the examples. Abuse is typically a few words
in an otherwise ordinary text, so plain TF-IDF would match neighbours on topic rather than toxicity. Terms associated
with the label (Yang and Pedersen, 1997) are therefore boosted, as in supervised term weighting (Debole and Sebastiani,
2003). A block-max index finds the exact nearest examples by cosine similarity, and their distance-weighted vote is
calibrated into a probability (Platt, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hazegrid.llm.block_max import BlockMaxIndex, SparseRows
from hazegrid.llm.examples import labelled_examples
from hazegrid.llm.rows import row_key, settle
from hazegrid.llm.text import let, text_or_empty, words
from hazegrid.llm.tfidf import (
    STEM_MARK,
    WORD_CHARACTERS,
    TermCounts,
    Vocabulary,
    count_terms,
    iter_batches,
    unit_vectors,
)
from hazegrid.primitives.execution import prepare_lookup_table

# Added to a neighbour's cosine distance before inverting it, so an identical text does not decide the vote alone.
_MIN_DISTANCE = 0.05

# Near-duplicate detection: minimum Jaccard similarity of five-word shingles, and number of MinHash functions.
_COPY_SIMILARITY, _COPY_HASHES = 0.8, 8

_EVIDENCE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "toxic": pa.bool_(), "cosine": pa.float64()})
)
_TERMS = pa.list_(
    pa.struct({"count": pa.int64(), "term": pa.int64(), "is_stem": pa.bool_()})
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters and size limits for the toxicity model.

    The model is trained on at most ``max_examples`` labelled documents. The index, which is copied to every task,
    holds complete examples up to a total of ``max_postings`` distinct (example, word) pairs. A word, or its first
    ``stem_length`` characters, is selected if it multiplies the odds of toxicity by at least ``min_odds_ratio``, at
    a significance threshold where only about ``chance_terms`` false positives are expected. The weight of each
    selected term is multiplied by ``emphasis``, regardless of how many terms are selected.
    """

    neighbours: int = 7
    stem_length: int = 7
    min_odds_ratio: float = 8
    chance_terms: float = 20
    emphasis: float = 8
    max_examples: int = 20_000
    max_postings: int = 2_000_000


@dataclass(frozen=True)
class _NeighbourSearch:
    """The state a task needs to search the ``examples`` (ids and labels), including their term ``counts``.

    The counts are much smaller than the index, so they are sent to the executors and each task builds its own index.
    """

    vocabulary: Vocabulary
    term_weights: np.ndarray
    counts: SparseRows
    examples: pa.Table

    def evidence(self, k: int) -> Column:
        """Return a column with the ``k`` nearest examples for each row's text."""

        def search_batch(index: BlockMaxIndex, texts: pa.Array) -> pa.Array:
            counts = self.vocabulary.counts(
                count_terms(texts, self.vocabulary.stem_length), len(texts)
            )
            rows, example_indices, cosines = index.nearest(
                unit_vectors(counts, self.term_weights), k
            )
            example_columns = (
                column.combine_chunks()
                for column in self.examples.take(example_indices).columns
            )
            return _as_lists(len(texts), rows, [*example_columns, cosines], _EVIDENCE)

        def find_nearest_examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = BlockMaxIndex(
                unit_vectors(self.counts, self.term_weights), len(self.vocabulary.terms)
            )
            for texts in batches:
                yield pa.concat_arrays(
                    [search_batch(index, batch) for batch in iter_batches(texts)]
                )

        return F.arrow_udf(find_nearest_examples, from_arrow_type(_EVIDENCE))(
            _lowercase_text()
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return one row per document with its ``row_key``, ``doc_id``, ``score`` from 0 to 1, and ``evidence``.

    The training examples are the documents whose ``toxic`` value in ``labels`` is 0 or 1. Document frequencies are
    computed over all of ``docs``; out-of-vocabulary words get a document frequency of 1. The evidence lists the
    nearest examples' ``doc_id``, ``toxic`` and ``cosine``, nearest first. Documents are scored on their text only.

    A text that is null, empty or shares no word with any example has no neighbours and gets the lowest score. Long
    texts are not truncated. Ties between examples are broken using their texts. Null labels are ignored, and all
    scores are 0 if there are no examples. Rows with a null id are scored but not used as examples. Duplicate rows
    are reported once. Empty input produces empty output. Extra columns are ignored.
    """
    examples = _deduplicate_examples(
        labelled_examples(docs, labels, "toxic", settings.max_examples)
    )
    indexed_examples = _limit_to_index_capacity(examples, settings.max_postings)
    search = _prepare_search(
        docs, indexed_examples, select_terms(examples, settings), settings
    )

    # Calibrate on leave-one-out votes: each example is excluded from its own neighbours.
    neighbours = F.slice(
        F.filter("evidence", lambda example: example.doc_id != F.col("doc_id")),
        1,
        settings.neighbours,
    )
    votes = indexed_examples.withColumn(
        "evidence", search.evidence(settings.neighbours + 1)
    ).select(_weighted_vote(neighbours), "label")
    slope, intercept = fit_calibration(
        *np.array(sorted(votes.collect()), float).reshape(-1, 2).T
    )

    with_evidence = docs.select(
        row_key(), search.evidence(settings.neighbours).alias("evidence")
    ).dropDuplicates(["row_key"])
    score = 1 / (1 + F.exp(-slope * _weighted_vote(F.col("evidence")) - intercept))
    return with_evidence.select(
        "row_key", "row_key.doc_id", score.alias("score"), "evidence"
    )


def select_terms(
    examples: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Select each ``term`` in the examples' ``text`` that is associated with a positive ``label``, with its ``ratio``.

    Terms are scored by the log-likelihood ratio of their toxic rate against the base rate. By the Chernoff bound,
    an unrelated term reaches a ratio r with a probability of at most exp(-r). A stem is counted once for each
    distinct word in a text that starts with it, so related words are detected even when each one is rare.
    """
    occurrences = _term_occurrences(examples, settings.stem_length)
    counts = settle(
        occurrences.groupBy("term").agg(
            F.count("*").alias("texts"), F.count_if("label").alias("toxic")
        )
    )
    base_rate = examples.agg((F.count_if("label") + 1) / (F.count("*") + 2)).first()[0]

    def log_ratio_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("texts") / expected_rate)
        ).otherwise(0.0)

    toxic_count = F.col("toxic")
    clean_count = F.col("texts") - F.col("toxic")
    log_likelihood_ratio = log_ratio_term(toxic_count, base_rate) + log_ratio_term(
        clean_count, 1 - base_rate
    )
    meets_odds_ratio = (
        toxic_count / base_rate
        >= settings.min_odds_ratio * clean_count / (1 - base_rate)
    )
    is_significant = log_likelihood_ratio >= log(
        max(counts.count(), 1) / settings.chance_terms
    )
    return counts.where(meets_odds_ratio & is_significant).select(
        "term", log_likelihood_ratio.alias("ratio")
    )


def fit_calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling from votes to labels by Newton's method, and return the non-negative slope and the intercept."""
    positives = labels.sum()
    if not positives:
        return 0.0, -np.inf
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.stack([votes, np.ones(len(votes))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (design * (predicted * (1 - predicted))[:, None])
        coefficients += np.linalg.solve(
            hessian + 1e-3 * np.eye(2), design.T @ (targets - predicted)
        )
    if coefficients[0] < 0:
        return 0.0, log(targets.mean() / (1 - targets.mean()))
    return float(coefficients[0]), float(coefficients[1])


def _lowercase_text() -> Column:
    return F.lower(F.make_valid_utf8(text_or_empty()))


def _words() -> Column:
    return words(_lowercase_text(), f"[{WORD_CHARACTERS}]+")


def _stem(word: Column, length: int) -> Column:
    return F.when(
        F.length(word) > length,
        F.concat(F.substring(word, 1, length), F.lit(STEM_MARK)),
    )


def _term_occurrences(examples: DataFrame, stem_length: int) -> DataFrame:
    """Explode each example into (``label``, ``term``) rows, one for each distinct word and one for its stem, if any."""

    def append_stems(tokens: Column) -> Column:
        return F.concat(
            tokens, F.transform(tokens, lambda word: _stem(word, stem_length))
        )

    return examples.select(
        "label", F.explode(let(F.array_distinct(_words()), append_stems)).alias("term")
    ).dropna()


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of a retained example with the same label, and give each example a unique ``copy_key``.

    Without this, every word in a heavily duplicated toxic text would appear toxic. Each text is compared with the
    first text in each of its MinHash buckets, so a shared passage alone does not make two texts duplicates.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - 5, F.lit(0)))
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(tokens, start + offset) for offset in range(5))
            ),
        )
        return F.array_distinct(hashes)

    def compute_signature(hashes: Column) -> Column:
        def min_hash(seed: int) -> Column:
            return F.array_min(
                F.transform(hashes, lambda shingle: F.xxhash64(shingle, F.lit(seed)))
            )

        return F.array(*map(min_hash, range(_COPY_HASHES)))

    distinct = examples.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    shingles = let(_words(), hash_shingles)
    keyed = settle(distinct.withColumn("copy_key", F.xxhash64("text", "label")))
    buckets = keyed.select(
        "copy_key", "label", F.explode(let(shingles, compute_signature)).alias("hash")
    )
    min_key = F.min("copy_key").over(Window.partitionBy("label", "hash"))
    pairs = prepare_lookup_table(
        buckets.select("copy_key", min_key.alias("original"))
        .where("copy_key != original")
        .distinct()
    )
    originals = keyed.withColumnRenamed("copy_key", "original").join(
        pairs, "original", "semi"
    )
    candidates = keyed.join(pairs, "copy_key").select(
        "copy_key", "original", shingles.alias("phrases")
    )
    candidate_pairs = candidates.join(
        originals.select("original", shingles.alias("theirs")).hint("merge"), "original"
    )
    similarity = F.size(F.array_intersect("phrases", "theirs")) / F.size(
        F.array_union("phrases", "theirs")
    )
    similar_pairs = settle(
        candidate_pairs.where(similarity >= _COPY_SIMILARITY).select(
            "copy_key", "original"
        )
    )
    duplicates = similar_pairs.join(
        similar_pairs.selectExpr("copy_key AS original"), "original", "anti"
    )
    return keyed.join(
        prepare_lookup_table(duplicates.select("copy_key")), "copy_key", "anti"
    )


def _limit_to_index_capacity(examples: DataFrame, max_postings: int) -> DataFrame:
    """Select examples in hash order while their cumulative posting count is within ``max_postings``."""
    sizes = examples.select(
        "copy_key", F.size(F.array_distinct(_words())).alias("postings")
    )
    cumulative = sizes.withColumn(
        "postings", F.sum("postings").over(Window.orderBy("copy_key"))
    )
    return examples.join(
        prepare_lookup_table(cumulative.where(F.col("postings") <= max_postings)),
        "copy_key",
        "semi",
    )


def _count_example_terms(
    examples: DataFrame, boosted_terms: np.ndarray, stem_length: int
) -> tuple[pa.Table, TermCounts]:
    """Collect the examples' ids and labels, and the counts of their words and of any stems in ``boosted_terms``.

    Examples are sorted by label and most frequent word, a proxy for language, so similar examples are adjacent.
    """

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, stem_length)
        keep_mask = ~term_counts.is_stem | np.isin(term_counts.terms, boosted_terms)
        rows, terms, counts, is_stem = (field[keep_mask] for field in term_counts)
        return _as_lists(len(texts), rows, [counts, terms, is_stem], _TERMS)

    def build_term_lists(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(count_batch_terms, iter_batches(texts)))

    with_terms = examples.withColumn(
        "terms",
        F.arrow_udf(build_term_lists, from_arrow_type(_TERMS))(_lowercase_text()),
    )
    table = with_terms.selectExpr(
        "bigint(doc_id)", "label", "terms", "array_max(terms).term AS term", "copy_key"
    ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("label", "term", "copy_key")]
    ).combine_chunks()
    counts, terms, is_stem = (
        field.to_numpy() for field in pc.list_flatten(table["terms"]).flatten()
    )
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    return table.select(["doc_id", "label"]), TermCounts(rows, terms, counts, is_stem)


def _prepare_search(
    docs: DataFrame,
    indexed_examples: DataFrame,
    selected_terms: DataFrame,
    settings: ToxicitySettings,
) -> _NeighbourSearch:
    """Build the search over ``indexed_examples``. The driver collects only their terms, bounded by ``max_postings``."""
    occurrences = _term_occurrences(indexed_examples, settings.stem_length).join(
        prepare_lookup_table(selected_terms), "term"
    )
    boosted_terms = (
        occurrences.select(F.xxhash64("term")).distinct().toArrow()[0].to_numpy()
    )
    examples, term_counts = _count_example_terms(
        indexed_examples, boosted_terms, settings.stem_length
    )
    vocabulary = Vocabulary(
        np.union1d(term_counts.terms, boosted_terms), settings.stem_length
    )
    term_weights = _inverse_document_frequencies(docs, vocabulary)
    term_weights[vocabulary.numbers(boosted_terms)] *= settings.emphasis
    return _NeighbourSearch(
        vocabulary,
        term_weights,
        vocabulary.counts(term_counts, len(examples)),
        examples,
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute each term's smoothed IDF over documents with words. The last entry is for out-of-vocabulary words."""
    vocab_size = len(vocabulary.terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each term's document frequency. Index ``vocab_size`` holds the number of documents with any term."""
        totals = np.zeros(vocab_size + 1, np.int64)
        for texts in (texts for batch in batches for texts in iter_batches(batch[0])):
            term_counts = count_terms(texts, vocabulary.stem_length)
            totals[:-1] += np.bincount(
                vocabulary.numbers(term_counts.terms), minlength=vocab_size + 1
            )[:-1]
            totals[-1] += np.count_nonzero(np.diff(term_counts.rows, prepend=-1))
        yield pa.record_batch(
            {"number": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = docs.select(_lowercase_text().alias("text")).mapInArrow(
        count_partition, "number bigint, count bigint"
    )
    term_ids, counts = partial_counts.groupBy("number").sum("count").toArrow().columns
    frequencies = np.bincount(term_ids.to_numpy(), counts.to_numpy(), vocab_size + 1)
    return 1 + np.log((1 + frequencies[-1]) / (1 + np.append(frequencies[:-1], 1)))


def _as_lists(
    num_rows: int, row_indices: np.ndarray, fields: list, list_type: pa.ListType
) -> pa.Array:
    """Group the ``fields`` arrays into ``num_rows`` lists of structs by ``row_indices``, which must be ascending."""
    entries = pa.StructArray.from_arrays(fields, fields=list(list_type.value_type))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), entries
    )


def _weighted_vote(evidence: Column) -> Column:
    """Compute the fraction of neighbours that are toxic, weighted by inverse distance."""

    def sum_weights(examples: Column) -> Column:
        return F.aggregate(
            examples,
            F.lit(0.0),
            lambda acc, example: acc + 1 / (1 + _MIN_DISTANCE - example.cosine),
        )

    def compute_toxic_fraction(examples: Column) -> Column:
        return F.try_divide(
            sum_weights(F.filter(examples, lambda example: example.toxic)),
            sum_weights(examples),
        )

    return F.coalesce(let(evidence, compute_toxic_fraction), F.lit(0.0))
