"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD.

Term frequency is binary, so a repeated word can't dominate a passage.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.batches import ranges, split_batches
from receiptlens.llm.words import Words
from receiptlens.vectors import sum_vectors

PASSAGE_WORDS = 16
TERM_BITS = 20
# Term id used to pad a passage. Its weight is 0.
PADDING = 1 << TERM_BITS

# Maximum number of term rows in the latent space; terms in larger vocabularies share rows.
MAX_ROWS = 1 << 15

_OVERSAMPLING = 8
_POWER_PASSES = 2
_PASSAGES_AT_ONCE = 500
_PASSAGES_PER_TASK = 4000

# Number of most frequent terms in each task's co-occurrence matrix. Affects only performance.
_PAIRED_TERMS = 2048


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return (hashes >> (64 - TERM_BITS)).astype(np.int32)


def distinct_terms(terms: np.ndarray) -> np.ndarray:
    """Sort each row of ``terms`` and replace duplicates with padding."""
    terms = np.sort(terms)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = PADDING
    return terms


@dataclass(frozen=True)
class Passages:
    """Texts as rows of ``PASSAGE_WORDS`` terms. Text ``i`` spans rows ``bounds[i]:bounds[i+1]``.

    ``terms`` holds each row's deduplicated terms, and ``in_order`` holds the original sequence.
    """

    terms: np.ndarray
    in_order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Passages":
        lengths = np.diff(words.bounds)
        bounds = np.append(0, np.cumsum(-(-lengths // PASSAGE_WORDS)))
        terms = np.full(bounds[-1] * PASSAGE_WORDS, PADDING, np.int32)
        terms[ranges(bounds[:-1] * PASSAGE_WORDS, lengths)] = hashes_to_terms(
            words.hashes
        )
        terms = terms.reshape(-1, PASSAGE_WORDS)
        return cls(distinct_terms(terms), terms, bounds)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF weight over all passages in ``texts``, and the passage count."""

    def count_terms(batches):
        counts = np.zeros(PADDING + 1)
        for batch in split_batches(batches):
            terms = Passages.of(Words.of(batch["text"])).terms
            np.add.at(counts, terms[terms != PADDING], 1.0)
            counts[PADDING] += len(terms)
        return counts

    counts = sum_vectors(texts.select("text"), count_terms, PADDING + 1)
    weights = 1 + np.log((1 + counts[PADDING]) / (1 + counts))
    weights[PADDING] = 0
    return weights.astype(np.float32), int(counts[PADDING])


def to_record_batch(terms: np.ndarray) -> pa.RecordBatch:
    """Convert passages to a record batch with a ``terms`` column and one row per passage."""
    offsets = np.arange(0, terms.size + 1, PASSAGE_WORDS, dtype=np.int32)
    return pa.record_batch({"terms": pa.ListArray.from_arrays(offsets, terms.ravel())})


def compute_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    weights = idf[terms]
    return np.sqrt(np.einsum("ij,ij->i", weights, weights))


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings, where term ``t`` contributes ``idf[t] * vectors[row_of[t]]``.

    Row 0 is the zero vector, used for out-of-vocabulary terms.
    """

    row_of: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the TF-IDF vector of each row of ``terms`` into this space."""
        projections = np.zeros((len(terms), self.vectors.shape[1]), np.float32)
        for start in range(0, len(terms), _PASSAGES_AT_ONCE):
            chunk = slice(start, start + _PASSAGES_AT_ONCE)
            vectors = self.vectors.take(self.row_of[terms[chunk]], axis=0)
            projections[chunk] = np.einsum(
                "pt,ptd->pd", self.idf[terms[chunk]], vectors
            )
        return projections


def fit_latent_space(
    passages: DataFrame,
    count: int,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    seed: int,
    texts: DataFrame | None = None,
    text_weight: float = 1.0,
) -> LatentSpace:
    """Compute the top ``rank`` right singular vectors of a passage matrix A (Halko et al., 2011).

    A has a row for each of the roughly ``count`` ``passages`` and for every passage in ``texts``.
    Each row is the L2-normalised TF-IDF vector, scaled by the square root of its ``weight`` or of
    ``text_weight`` and restricted to ``vocabulary``. Each task multiplies its partition's share of
    A^T A by a thin, randomly initialised basis; only the basis and the summed product are held on
    the driver.
    """
    term_to_row = np.zeros(PADDING + 1, np.int32)
    term_to_row[vocabulary] = 1 + np.arange(len(vocabulary)) % MAX_ROWS
    is_used = np.arange(1 + min(len(vocabulary), MAX_ROWS))[:, None] > 0
    passages = passages.repartition(1 + count // _PASSAGES_PER_TASK)

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(term_to_row, idf, (basis * is_used).astype(np.float32))

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        space = build_space(basis)

        def compute_passage_product(batches):
            weighted_batches = (
                (
                    batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS),
                    batch["weight"],
                )
                for batch in batches
            )
            return _gram_product(weighted_batches, space)

        def compute_text_product(batches):
            passage_batches = (
                Passages.of(Words.of(batch["text"])) for batch in split_batches(batches)
            )
            return _gram_product(
                ((batch.terms, text_weight) for batch in passage_batches), space
            )

        total = sum_vectors(passages, compute_passage_product, basis.size)
        if texts is not None:
            total += sum_vectors(
                texts.select("text"), compute_text_product, basis.size, np.float32
            )
        return total.reshape(basis.shape)

    width = min(rank + _OVERSAMPLING, len(is_used))
    product = np.random.default_rng(seed).standard_normal((len(is_used), width))
    for _ in range(_POWER_PASSES):
        basis = np.linalg.qr(product).Q
        product = multiply_by_gram(basis)
    rotation = np.linalg.eigh(basis.T @ product).eigenvectors
    return build_space(basis @ rotation[:, ::-1][:, :rank])


def _gram_product(
    weighted_batches: Iterable[tuple[np.ndarray, ArrayLike]], space: LatentSpace
) -> np.ndarray:
    """Compute ``A.T @ A @ space.vectors`` from batches of passages and their weights.

    Most passages contain only frequent terms. These are accumulated into a co-occurrence matrix
    that is multiplied once, which is far cheaper than projecting each passage.
    """
    vocabulary = np.flatnonzero(space.row_of)
    frequent_terms = vocabulary[
        np.argsort(space.idf[vocabulary], kind="stable")[:_PAIRED_TERMS]
    ]
    # Index 0 marks out-of-vocabulary terms, and -1 marks rare terms in the vocabulary.
    term_to_index = np.zeros(PADDING + 1, np.int16)
    matrix_dim = len(frequent_terms) + 1
    term_to_index[vocabulary] = -1
    term_to_index[frequent_terms] = np.arange(1, matrix_dim)
    cooccurrence = np.zeros(matrix_dim * matrix_dim)
    total = np.zeros(space.vectors.shape[::-1])
    for terms, weight in weighted_batches:
        scale = (
            np.asarray(weight, float)
            / compute_tfidf_norms(terms, space.idf).astype(float) ** 2
        )
        indices = term_to_index[terms]
        has_rare = (indices < 0).any(axis=1)
        _accumulate_projections(total, terms[has_rare], scale[has_rare], space)
        pair_mask = (indices > 0) & ~has_rare[:, None]
        counts = pair_mask.sum(axis=1)
        values = space.idf[terms[pair_mask]] * np.repeat(np.sqrt(scale), counts)
        _accumulate_pair_products(
            cooccurrence, matrix_dim, indices[pair_mask].astype(np.intp), values, counts
        )

    rows = space.row_of[frequent_terms]
    half_gram = cooccurrence.reshape(matrix_dim, matrix_dim)[1:, 1:]
    vectors = space.vectors[rows].astype(float)
    np.add.at(
        total.T,
        rows,
        half_gram @ vectors
        + half_gram.T @ vectors
        - half_gram.diagonal()[:, None] * vectors,
    )
    return total.T


def _accumulate_pair_products(
    cooccurrence: np.ndarray,
    matrix_dim: int,
    places: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add the pairwise products within each run of ``values`` to ``cooccurrence``.

    ``counts`` holds the run lengths and ``places`` each value's matrix index. Every unordered pair
    is added once, including each value paired with itself.
    """
    starts = counts.cumsum() - counts
    for count in np.unique(counts[counts > 0]):
        positions = starts[counts == count] + np.arange(count)[:, None]
        indices = places[positions]
        run_values = values[positions]
        i, j = np.triu_indices(count)
        flat_indices = (indices * matrix_dim)[i] + indices[j]
        products = run_values[i] * run_values[j]
        np.add.at(cooccurrence, flat_indices.ravel(), products.ravel())


def _accumulate_projections(
    total: np.ndarray, terms: np.ndarray, scale: np.ndarray, space: LatentSpace
) -> None:
    """Add each passage's scaled projection to its terms' columns in ``total``."""
    passage_indices, positions = np.nonzero(space.row_of[terms])
    known_terms = terms[passage_indices, positions]
    rows = space.row_of[known_terms].astype(np.intp)
    values = space.idf[known_terms] * scale[passage_indices]
    for sums, projections in zip(
        total, space.project(terms).T.astype(float, order="C")
    ):
        np.add.at(sums, rows, projections[passage_indices] * values)
