"""Vectorized term counting and TF-IDF weighting for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from hazegrid.llm.block_max import SparseRows

# Word characters, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

# Suffix that distinguishes a stem from a word with the same spelling.
STEM_MARK = "-"

# Matches the seed of Spark's xxhash64, so term hashes are the same in Python and Spark.
_SEED = 42

_BATCH_BYTES = 2**22


class TermCounts(NamedTuple):
    """Parallel arrays with one entry per (text, term) pair: row index (ascending), term hash, count and stem flag."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    is_stem: np.ndarray


def iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split the texts into batches of a few megabytes to bound memory usage during term counting."""
    boundaries = (
        np.flatnonzero(
            np.diff(pc.binary_length(texts).to_numpy().cumsum() // _BATCH_BYTES)
        )
        + 1
    )
    return (
        texts[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(texts)])
    )


def count_terms(texts: pa.Array, stem_length: int) -> TermCounts:
    """Count words and stems in non-null texts. A stem is the first ``stem_length`` characters of a longer word."""
    # Regex splitting is slow, so split on whitespace first and apply the regex once per distinct chunk.
    chunks = pc.ascii_split_whitespace(texts)
    encoded_chunks = chunks.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(encoded_chunks.dictionary, f"[^{WORD_CHARACTERS}]+")
    words = parts.flatten().dictionary_encode()
    chunk_word_ids = pa.ListArray.from_arrays(parts.offsets, words.indices).take(
        encoded_chunks.indices
    )
    rows = np.repeat(
        pc.list_parent_indices(chunks).to_numpy(),
        chunk_word_ids.value_lengths().to_numpy(),
    )
    rows, term_ids, counts = _count_pairs(rows, chunk_word_ids.flatten().to_numpy())

    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    stems = pc.utf8_slice_codeunits(
        words.dictionary, 0, stem_length
    ).dictionary_encode()
    terms = [
        *unique_words,
        *(stem + STEM_MARK for stem in stems.dictionary.to_numpy(zero_copy_only=False)),
    ]
    hashes = np.array(
        [xxh64_intdigest(term.encode(), _SEED) for term in terms], np.uint64
    ).view(np.int64)
    lengths = pc.utf8_length(words.dictionary).to_numpy()[term_ids]
    pair_indices = np.concatenate(
        [np.flatnonzero(lengths > 0), np.flatnonzero(lengths > stem_length)]
    )
    all_ids = np.append(
        term_ids[lengths > 0],
        len(unique_words) + stems.indices.to_numpy()[term_ids[lengths > stem_length]],
    )
    rows, term_ids, counts = _count_pairs(
        np.repeat(rows[pair_indices], counts[pair_indices]),
        np.repeat(all_ids, counts[pair_indices]),
    )
    return TermCounts(rows, hashes[term_ids], counts, term_ids >= len(unique_words))


@dataclass(frozen=True)
class Vocabulary:
    """The hashed ``terms`` in ascending order, one per vector dimension, and the length used for stemming."""

    terms: np.ndarray
    stem_length: int

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to vocabulary indices. Out-of-vocabulary terms map to ``len(self.terms)``."""
        return (
            pc.index_in(hashes, pa.array(self.terms))
            .fill_null(len(self.terms))
            .to_numpy()
        )

    def counts(self, term_counts: TermCounts, num_texts: int) -> SparseRows:
        """Build a sparse document-term matrix in the smallest dtypes that fit, dropping out-of-vocabulary stems."""
        term_ids = self.numbers(term_counts.terms)
        keep_mask = (term_ids < len(self.terms)) | ~term_counts.is_stem
        fields = (
            field[keep_mask]
            for field in (term_counts.rows, term_ids, term_counts.counts)
        )
        return SparseRows(
            num_texts,
            *(
                field.astype(np.min_scalar_type(field.max(initial=0)))
                for field in fields
            ),
        )


def unit_vectors(counts: SparseRows, term_weights: np.ndarray) -> SparseRows:
    """Multiply sublinear term frequencies by ``term_weights`` and L2-normalize each row.

    The last weight applies to out-of-vocabulary words, which contribute to the norm although they match nothing.
    """
    rows = counts.rows.astype(np.intp)
    terms = counts.terms.astype(np.intp)
    weights = (1 + np.log(counts.weights, dtype=float)) * term_weights[terms]
    in_vocab = terms < len(term_weights) - 1
    norms = np.sqrt(np.bincount(rows, weights**2, counts.size))
    return SparseRows(
        counts.size,
        rows[in_vocab],
        terms[in_vocab],
        weights[in_vocab] / norms[rows[in_vocab]],
    )


def _count_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(
        rows.astype(np.int64) << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
