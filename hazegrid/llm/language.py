"""Language identification with span-level labels for mixed-language text.

A word's candidate languages are those that used its script in the training data. Each candidate scores the word with
naive Bayes over character unigrams and trigrams. Viterbi decoding then finds the highest-scoring label sequence,
with a penalty for each language switch, so that an isolated foreign word does not start a new span.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hazegrid.llm.scripts import SCRIPTS, Words
from hazegrid.llm.text import text_or_empty

UNDETERMINED = "und"

# A language is a candidate for a script if at least this fraction of its training letters are in that script.
_MIN_SCRIPT_SHARE = 0.05

# Fraction of a language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01

# Cap on one word's evidence against a candidate, in nats, so that a name or typo does not start a new span.
_MAX_WORD_EVIDENCE = 8.0

# Approximate bytes of text per batch, sized for this many languages. Batches shrink if there are more languages.
_SLICE_BYTES, _LANGUAGES_AT_ONCE = 2**20, 32

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Observed bucket frequencies (``shares``) and ``scripts`` for each of ``languages``, most frequent first."""

    languages: list[str]
    hash_bits: int
    shares: list[tuple[np.ndarray, np.ndarray]]
    scripts: np.ndarray

    def log_probabilities(self, language_idx: int) -> np.ndarray:
        """Return a language's smoothed log probability per hash bucket. Bucket 0 (non-letters) contributes zero."""
        (buckets, freqs), unseen_prob = (
            self.shares[language_idx],
            _SMOOTHING / 2**self.hash_bits,
        )
        log_probs = np.full(2**self.hash_bits, np.log(unseen_prob), np.float32)
        log_probs[0], log_probs[buckets] = 0, np.log(
            (1 - _SMOOTHING) * freqs + unseen_prob
        )
        return log_probs


def train_language_model(docs: DataFrame, hash_bits: int = 16) -> LanguageModel:
    """Train a model from the n-gram and script counts of every ``text`` with a non-null ``lang``.

    Any number of languages is supported. Only observed buckets are stored, so a rare label needs few and no language
    exceeds ``2 ** hash_bits``, regardless of corpus size. Texts without letters are ignored. Duplicate rows each count.
    """
    labelled = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), _valid_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_features, hash_bits), "lang string, feature int, count bigint"
    )
    counts = partial_counts.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    seen_features = F.collect_list(F.struct("feature", "count")).alias("seen")
    table = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("size"), seen_features)
        .toArrow()
    )
    table = table.sort_by([("size", "descending"), ("lang", "ascending")])

    shares = []
    scripts = np.zeros((len(table), len(SCRIPTS)), bool)
    for script_mask, entries in zip(scripts, table["seen"]):
        features, freqs = (field.to_numpy() for field in entries.values.flatten())
        is_ngram = features < 2**hash_bits
        shares.append(
            (
                features[is_ngram],
                (freqs[is_ngram] / freqs[is_ngram].sum()).astype(np.float32),
            )
        )
        script_mask[features[~is_ngram] - 2**hash_bits] = (
            freqs[~is_ngram] >= _MIN_SCRIPT_SHARE * freqs[~is_ngram].sum()
        )
    return LanguageModel(table["lang"].to_pylist(), hash_bits, shares, scripts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 14.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1, and the language ``spans`` for each input row.

    Each span has ``start`` and ``end`` offsets in code points (end exclusive) and a ``lang``. The predicted language
    is the one with the most letters. Its score is its fraction of the letters times its posterior probability over
    them. Each language switch costs ``switch_penalty`` nats. Predictions depend only on the text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Words in an unknown script are merged into a neighbouring span and add nothing to the score. Ties go to the most
    frequent training language. Long texts are not truncated. Rows are labelled independently, so duplicate rows and
    null ids have no effect. Empty input returns an empty result. Extra columns are ignored.
    """

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        for indices, batch in (
            _batch_by_length(texts, len(model.languages)) if model.languages else ()
        ):
            for text_idx, prediction in _predict(
                model, switch_penalty, Words.of(batch)
            ):
                predictions[indices[text_idx]] = prediction
        return pa.array(predictions, _PREDICTION)

    prediction = F.arrow_udf(predict, from_arrow_type(_PREDICTION))(_valid_text())
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def score_words(model: LanguageModel, words: Words) -> np.ndarray:
    """Return (languages, words) log-likelihoods relative to each word's best candidate; -inf for non-candidates."""
    candidates = model.scripts[:, words.scripts]
    ngrams = words.grams(model.hash_bits).astype(np.intp)
    scores = np.zeros(candidates.shape, np.float32)
    for language_idx in np.flatnonzero(candidates.any(axis=1)):
        unigram_scores, trigram_scores = model.log_probabilities(language_idx).take(
            ngrams
        )
        scores[language_idx] = np.add.reduceat(
            unigram_scores + trigram_scores, words.starts
        )
    candidates |= ~candidates.any(axis=0)
    scores *= model.scripts.any(axis=0)[words.scripts]
    best_scores = np.where(candidates, scores, -np.inf).max(axis=0)
    return np.where(
        candidates, np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE), -np.inf
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each word, for sequences of the given ``lengths`` concatenated in ``scores``.

    ``scores`` has shape (labels, words). Decoding is vectorized across sequences, with one step per word of the longest.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence_starts = (lengths.cumsum() - lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_offsets = np.append(0, active_counts.cumsum())

    # Backpointers for each word, in step order: whether to stay on each label, and the best label to switch from.
    should_stay = np.zeros(scores.shape, bool)
    best_previous = np.zeros(scores.shape[1], np.intp)
    path_scores = np.zeros((len(scores), len(lengths)))
    for step in range(len(active_counts)):
        start, end = step_offsets[step : step + 2].tolist()
        active = path_scores[:, : end - start]
        switch_scores = active.max(axis=0) - penalty
        should_stay[:, start:end], best_previous[start:end] = (
            active >= switch_scores,
            active.argmax(axis=0),
        )
        np.maximum(active, switch_scores, out=active)
        active += scores.take(sequence_starts[: end - start] + step, axis=1)

    labels = np.zeros(scores.shape[1], np.intp)
    current_labels = path_scores.argmax(axis=0)
    for step in reversed(range(len(active_counts))):
        start, end = step_offsets[step : step + 2].tolist()
        active = current_labels[: end - start]
        labels[sequence_starts[: end - start] + step] = active
        np.copyto(
            active,
            best_previous[start:end],
            where=~should_stay[active, np.arange(start, end)],
        )
    return labels


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _batch_by_length(
    texts: pa.Array, num_languages: int = 1
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield (original indices, texts) for size-bounded batches of texts of similar length."""
    sizes = (pc.binary_length(texts).to_numpy().astype(np.int64) + 1) * (
        1 + num_languages // _LANGUAGES_AT_ONCE
    )
    order = np.argsort(sizes, kind="stable")
    for indices in np.split(
        order, np.flatnonzero(np.diff(sizes[order].cumsum() // _SLICE_BYTES)) + 1
    ):
        yield indices, texts.take(indices).to_pylist()


def _count_features(
    hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial feature counts per language: n-gram buckets first, then letters per script."""
    counts = {}

    def flush_counts(language: pa.Scalar) -> pa.RecordBatch:
        features = counts.pop(language)
        seen = np.flatnonzero(features).astype(np.int32)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "feature": seen,
                "count": features[seen],
            }
        )

    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for _, texts in _batch_by_length(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = Words.of(texts)
                ngram_counts = np.bincount(
                    words.grams(hash_bits).ravel(), minlength=2**hash_bits
                )
                letter_counts = np.bincount(
                    words.scripts, words.ends - words.starts, len(SCRIPTS)
                ).astype(np.int64)
                counts[language] = counts.pop(language, 0) + np.concatenate(
                    [[0], ngram_counts[1:], letter_counts]
                )
            if len(counts) > _LANGUAGES_AT_ONCE:
                yield flush_counts(next(iter(counts)))
    yield from map(flush_counts, list(counts))


def _predict(
    model: LanguageModel, penalty: float, words: Words
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, prediction) for each text that contains at least one word."""
    if not len(words.starts):
        return
    first_words = words.first_words()
    scores = score_words(model, words)
    labels = viterbi(scores, np.diff(first_words), penalty)

    span_starts = np.union1d(
        np.flatnonzero(labels[1:] != labels[:-1]) + 1,
        first_words[first_words < len(labels)],
    )
    span_ends = np.append(span_starts[1:], len(labels)) - 1
    word_lengths = words.ends - words.starts
    letter_counts = np.add.reduceat(word_lengths, span_starts)
    known_letter_counts = np.add.reduceat(
        word_lengths * model.scripts.any(axis=0)[words.scripts], span_starts
    )
    span_scores = np.add.reduceat(scores, span_starts, axis=1, dtype=float)
    langs = [model.languages[label] for label in labels[span_starts]]

    first_spans = np.searchsorted(span_starts, first_words)
    for text_idx in np.flatnonzero(np.diff(first_spans)):
        spans = slice(first_spans[text_idx], first_spans[text_idx + 1])
        span_labels = labels[span_starts[spans]]
        shares = (
            np.bincount(span_labels, known_letter_counts[spans], len(model.languages))
            / letter_counts[spans].sum()
        )
        best = shares.argmax()
        log_likelihoods = span_scores[:, spans][:, span_labels == best].sum(axis=1)
        posterior = np.exp(log_likelihoods[best] - np.logaddexp.reduce(log_likelihoods))
        bounds = (
            np.stack([words.starts[span_starts[spans]], words.ends[span_ends[spans]]])
            - words.text_starts[text_idx]
        )
        yield text_idx, (
            model.languages[best],
            float(shares[best] * posterior),
            list(zip(*bounds.tolist(), langs[spans])),
        )
