"""Score toxicity with a weighted k-nearest-neighbours (k-NN) classifier.

Each text is an L2-normalized TF-IDF vector. A few insults barely change that vector, so its nearest
neighbours would be texts on the same topic. Fitting therefore selects toxic *keywords*: words that
are far more frequent in toxic examples than in clean ones. Only keywords contribute to the dot
product; other words only add to the vector's norm. The top-k search by cosine similarity is exact.
Each neighbour votes for its label, weighted by similarity, and a logistic model fitted on the
examples' leave-one-out votes converts the two vote totals into a probability.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from receiptlens.llm.batches import changes, columns, mix_hash64, split_batches
from receiptlens.llm.block_max import BlockMaxIndex, Neighbours, SparseRows
from receiptlens.llm.frames import select_document_texts
from receiptlens.llm.words import Words
from receiptlens.scratch import materialize_as_parquet
from receiptlens.vectors import sum_vectors

log = logging.getLogger(__name__)

# Document frequency is counted exactly for keywords and per hash bucket for all other words.
_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS

_NEWTON_STEPS = 30
_RIDGE = 0.1

_SCORE_COLUMNS = (
    "doc_id bigint, score double, toxic_votes double, clean_votes double, "
    "evidence array<struct<example_id: bigint, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. The ``max_*`` limits bound the size of the model sent to every task.

    ``neighbours``: number of neighbours that vote. ``evidence``: number of neighbours reported.
    ``min_significance``, ``min_odds_ratio``: minimum G statistic (p = 0.001 by default) and
    toxicity odds ratio for a keyword. If both are 0, every word in the examples is a keyword and
    the similarity is the standard TF-IDF cosine.
    ``max_examples``: size of the hash-based sample of labelled documents.
    ``max_words``: maximum number of keywords; the most significant are selected.
    ``max_postings``: maximum number of keyword postings; the sample is truncated to fit.
    """

    neighbours: int = 15
    evidence: int = 3
    min_significance: float = 10.83
    min_odds_ratio: float = 4.0
    max_examples: int = 50_000
    max_words: int = 200_000
    max_postings: int = 2_000_000
    seed: int = 42


class _Vocabulary:
    """Maps words to term ids: keywords first, followed by hash buckets for all other words."""

    def __init__(self, keyword_hashes: np.ndarray):
        self._telling = np.sort(keyword_hashes)
        self._may_tell = np.zeros(_BUCKETS, bool)
        self._may_tell[_hash_to_bucket(keyword_hashes)] = True
        self.n_telling = len(keyword_hashes)
        self.size = len(keyword_hashes) + _BUCKETS

    def count(self, texts: pa.Array) -> SparseRows:
        """Return the term frequencies of each text."""
        words = Words.of(texts)
        buckets = _hash_to_bucket(words.hashes)
        term_ids = buckets + self.n_telling
        candidate_indices = np.flatnonzero(self._may_tell[buckets])
        keyword_indices = np.searchsorted(
            self._telling[:-1], words.hashes[candidate_indices]
        )
        is_keyword = self._telling[keyword_indices] == words.hashes[candidate_indices]
        term_ids[candidate_indices[is_keyword]] = keyword_indices[is_keyword]

        key_offsets = np.arange(len(texts) + 1) * self.size
        keys = np.sort(np.repeat(key_offsets[:-1], np.diff(words.bounds)) + term_ids)
        group_starts = np.flatnonzero(changes(keys))
        distinct_keys = keys[group_starts]
        counts = np.diff(group_starts, append=len(keys))
        return SparseRows(
            distinct_keys % self.size,
            counts,
            np.searchsorted(distinct_keys, key_offsets),
        )


@dataclass(frozen=True)
class _TfidfVectorizer:
    terms: _Vocabulary
    idf: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        """Return the keyword components of each text's L2-normalized TF-IDF vector."""
        counts = self.terms.count(texts)
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        vectors = SparseRows(counts.terms, weights, counts.bounds).normalised()
        keyword_indices = np.flatnonzero(vectors.terms < self.terms.n_telling)
        return SparseRows(
            vectors.terms[keyword_indices],
            vectors.weights[keyword_indices],
            np.searchsorted(keyword_indices, vectors.bounds),
        )


@dataclass(frozen=True)
class _NeighborIndex:
    """Nearest-neighbour index over the labelled examples."""

    weighting: _TfidfVectorizer
    index: BlockMaxIndex
    ids: np.ndarray
    is_toxic: np.ndarray

    def nearest(self, texts: pa.Array, k: int) -> Neighbours:
        return self.index.search(self.weighting(texts), k)

    def votes(self, neighbours: Neighbours, texts: int) -> np.ndarray:
        """Return similarity-weighted vote totals with shape ``(2, texts)``: toxic, then clean."""
        is_toxic = self.is_toxic[neighbours.row]
        totals = [
            np.bincount(neighbours.query, neighbours.cosine * mask, texts)
            for mask in (is_toxic, ~is_toxic)
        ]
        return np.array(totals, float)


class _PlattCalibrator:
    """Platt scaling on ``log1p`` of the two vote totals, each divided by the mean vote weight."""

    def __init__(self, votes: np.ndarray, voters: int, is_toxic: np.ndarray):
        self._unit = votes.sum() / voters if votes.any() else 1.0
        n_toxic = is_toxic.sum()
        n_clean = (~is_toxic).sum()
        targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
        # Regularize toward a weak prior that predicts "clean" when there is no evidence.
        features = self._features(votes)
        prior = np.array([0.0, 0.0, -1.0])
        self._slopes = prior
        for _ in range(_NEWTON_STEPS):
            probs = self(votes)
            gradient = features @ (probs - targets) + _RIDGE * (self._slopes - prior)
            hessian = (features * probs * (1 - probs)) @ features.T + _RIDGE * np.eye(3)
            step = np.linalg.solve(hessian, gradient)
            self._slopes = self._slopes - step / max(1, np.abs(step).max())

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        logits = (self._slopes[:, None] * self._features(votes)).sum(axis=0)
        return np.exp(-np.logaddexp(0, -logits))

    def _features(self, votes: np.ndarray) -> np.ndarray:
        return np.vstack([np.log1p(votes / self._unit), np.ones(votes.shape[1])])


@dataclass(frozen=True)
class ToxicityModel:
    """Picklable fitted model returned by :func:`fit_toxicity_model`."""

    voters: _NeighborIndex
    calibration: _PlattCalibrator
    settings: ToxicitySettings


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on the ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic``).

    Document frequencies are computed over all ``docs``, labelled or not. Labels other than 0 and 1
    are ignored, and conflicting labels for a document resolve to 1. Exact duplicates and most
    near-duplicates with the same label are reduced to one example, so that ordinary words in a
    heavily duplicated text are not selected as keywords.
    """
    texts = select_document_texts(docs)
    examples = _sample_examples(texts, labels, settings)
    vocabulary = _Vocabulary(_select_toxic_keywords(examples, settings))
    knn_index = _index(
        examples,
        _TfidfVectorizer(vocabulary, _compute_idf(texts, vocabulary)),
        settings,
    )
    return ToxicityModel(
        knn_index, _fit_calibrator(examples, knn_index, settings.neighbours), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Predict the toxicity probability of ``docs`` (``doc_id``, ``text``) from their text alone.

    Returns one row per input row: ``doc_id``, ``score``, ``toxic_votes``, ``clean_votes`` and
    ``evidence`` (the nearest examples, each with ``example_id``, ``toxic`` and ``cosine``). No
    shuffle is required, and ``docs`` may be a streaming DataFrame.

    Text with no keywords, including null or empty text, has no neighbours and gets the same score
    as examples with no neighbours. Long texts are not truncated, and identical texts get identical
    results. Similarity ties are broken by index order. A model with no examples scores everything
    below 0.5. Rows with a null id and extra columns are ignored. Empty input produces empty output.
    """
    return select_document_texts(docs).mapInArrow(
        lambda batches: (
            _score_batch(batch, model) for batch in split_batches(batches)
        ),
        _SCORE_COLUMNS,
    )


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
    knn_index = model.voters
    neighbours = knn_index.nearest(batch["text"], model.settings.neighbours)
    votes = knn_index.votes(neighbours, len(batch))
    evidence = neighbours.first(model.settings.evidence)
    examples = pa.StructArray.from_arrays(
        [
            knn_index.ids[evidence.row],
            knn_index.is_toxic[evidence.row],
            evidence.cosine,
        ],
        ["example_id", "toxic", "cosine"],
    )
    offsets = np.searchsorted(evidence.query, np.arange(len(batch) + 1)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "score": model.calibration(votes),
            "toxic_votes": votes[0],
            "clean_votes": votes[1],
            "evidence": pa.ListArray.from_arrays(offsets, examples),
        }
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample and deduplicate the labelled examples.

    The result includes ``doc_id``, ``text``, ``is_toxic`` and ``draw`` (the sampling hash).
    """
    valid_labels = (
        labels.select(col("doc_id").cast("bigint"), col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id", lit(settings.seed)))
    )
    # Broadcast to avoid shuffling text. Both broadcasts have at most ``max_examples`` small rows.
    sampled = texts.join(
        broadcast(valid_labels.orderBy("draw").limit(settings.max_examples)), "doc_id"
    )

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.append_column(
                "family", pa.array(_min_hashes(Words.of(batch["text"])))
            )

    with_minhash = sampled.mapInArrow(
        add_minhash, f"{sampled.schema.toNullable().toDDL()}, family bigint"
    )
    with_minhash = materialize_as_parquet(
        with_minhash.withColumn("row", monotonically_increasing_id()), "examples"
    )
    first_example = F.min(struct("draw", "family", "is_toxic", "row")).alias("example")
    deduped_by_id = (
        with_minhash.groupBy("doc_id").agg(first_example).select("example.*")
    )
    representatives = deduped_by_id.groupBy("family", "is_toxic").agg(
        min_by("row", "draw").alias("row")
    )
    return with_minhash.join(
        broadcast(materialize_as_parquet(representatives, "chosen")), "row", "left_semi"
    )


def _min_hashes(words: Words) -> np.ndarray:
    """Return each text's MinHash over 3-word shingles. Near-duplicates are likely to share it."""
    lengths = np.diff(words.bounds)
    shingles = words.hashes
    words_remaining = np.repeat(words.bounds[1:], lengths) - np.arange(len(shingles))
    for shift in (1, 2):
        shingles = mix_hash64(shingles) + np.roll(words.hashes, -shift) * (
            words_remaining > shift
        )
    is_valid_shingle = (words_remaining > 2) | (
        words_remaining == np.repeat(lengths, lengths)
    )
    shingles = np.where(
        is_valid_shingle, mix_hash64(shingles).view(np.int64), np.iinfo(np.int64).max
    )
    min_hashes = np.zeros(len(lengths), np.int64)
    min_hashes[lengths > 0] = np.minimum.reduceat(
        shingles, words.bounds[:-1][lengths > 0]
    )
    return min_hashes


def _select_toxic_keywords(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return the hashes of words strongly associated with toxicity, by G-test and odds ratio."""
    n_examples, n_toxic = examples.agg(F.count("*"), count_if("is_toxic")).first()
    toxic_rate = (n_toxic + 0.5) / (n_examples + 1)

    def g_statistic(texts: Column, toxic_texts: Column) -> Column:
        cells = (
            (toxic_texts, texts * toxic_rate),
            (texts - toxic_texts, texts * (1 - toxic_rate)),
        )
        return 2 * sum(
            when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
            for observed, expected in cells
        )

    doc_freq = col("having")
    toxic_doc_freq = col("toxic_having")
    significance = g_statistic(doc_freq, toxic_doc_freq) + g_statistic(
        n_examples - doc_freq, n_toxic - toxic_doc_freq
    )
    odds = (toxic_doc_freq + toxic_rate) / (doc_freq - toxic_doc_freq + 1 - toxic_rate)
    keywords = (
        examples.select("text", "is_toxic")
        .mapInArrow(_count_words, "word bigint, having int, toxic_having int")
        .groupBy("word")
        .agg(
            F.sum(doc_freq).alias("having"), F.sum(toxic_doc_freq).alias("toxic_having")
        )
        .where(odds >= settings.min_odds_ratio * toxic_rate / (1 - toxic_rate))
        .select("word", F.abs(significance).alias("significance"))
        .where(col("significance") >= settings.min_significance)
    )
    top_keywords = keywords.orderBy(desc("significance"), "word").limit(
        settings.max_words
    )
    return top_keywords.toArrow()["word"].to_numpy().view(np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch, over all texts and over toxic texts."""
    for batch in split_batches(batches, 1 << 20):
        words, (is_toxic,) = Words.of(batch["text"]), columns(batch, "is_toxic")
        sort_order = np.argsort(words.hashes, kind="stable")
        hashes = words.hashes[sort_order]
        text_indices = words.text_of(sort_order)
        is_first_in_text = changes(hashes, text_indices)
        group_starts = np.flatnonzero(changes(hashes[is_first_in_text]))
        yield pa.record_batch(
            {
                "word": hashes[is_first_in_text][group_starts].view(np.int64),
                "having": np.diff(group_starts, append=is_first_in_text.sum()).astype(
                    np.int32
                ),
                "toxic_having": np.add.reduceat(
                    is_toxic[text_indices[is_first_in_text]],
                    group_starts,
                    dtype=np.int32,
                ),
            }
        )


def _compute_idf(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocabulary.size + 1)
        for batch in split_batches(batches):
            np.add.at(counts, vocabulary.count(batch["text"]).terms, 1.0)
            counts[-1] += len(batch)
        return counts

    counts = sum_vectors(texts.select("text"), count_doc_freqs, vocabulary.size + 1)
    return np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32)


def _index(
    examples: DataFrame, vectorizer: _TfidfVectorizer, settings: ToxicitySettings
) -> _NeighborIndex:
    """Build the k-NN index. Examples with no keywords can never match and are omitted."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors = vectorizer(batch["text"])
            rows = batch.drop_columns("text").take(vectors.rows)
            rows = rows.append_column("term", pa.array(vectors.terms, pa.int32()))
            yield rows.append_column("weight", pa.array(vectors.weights, pa.float64()))

    postings = examples.select("doc_id", "is_toxic", "draw", "text").mapInArrow(
        build_postings,
        "doc_id bigint, is_toxic boolean, draw bigint, term int, weight double",
    )
    postings = materialize_as_parquet(postings, "postings")
    if (n_postings := postings.count()) > settings.max_postings:
        posting_counts = postings.groupBy("draw").count().toArrow().sort_by("draw")
        cutoff = np.searchsorted(
            np.cumsum(posting_counts["count"]), settings.max_postings, "right"
        )
        postings = postings.where(col("draw") < posting_counts["draw"][cutoff].as_py())
        log.info(
            "indexing %d of the examples, whose %d postings are too many",
            cutoff,
            n_postings,
        )
    sort_keys = [
        ("doc_id", "ascending"),
        ("weight", "descending"),
        ("term", "ascending"),
    ]
    table = postings.drop("draw").toArrow().sort_by(sort_keys)

    doc_ids, is_toxic, term_ids, weights = (
        column.to_numpy() for column in table.columns
    )
    doc_starts = np.flatnonzero(changes(doc_ids))
    # Cluster examples by their highest-weighted term to tighten the block-max upper bounds.
    sort_order = np.lexsort((-weights[doc_starts], term_ids[doc_starts]))
    vectors = SparseRows(term_ids, weights, np.append(doc_starts, len(doc_ids))).take(
        sort_order
    )
    index = BlockMaxIndex(vectors, vectorizer.terms.n_telling)
    return _NeighborIndex(
        vectorizer,
        index,
        doc_ids[doc_starts[sort_order]],
        is_toxic[doc_starts[sort_order]],
    )


def _fit_calibrator(
    examples: DataFrame, voters: _NeighborIndex, k: int
) -> _PlattCalibrator:
    """Fit the calibrator on leave-one-out votes from each example's ``k`` nearest neighbours."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            candidates, (doc_ids,) = voters.nearest(batch["text"], k + 1), columns(
                batch, "doc_id"
            )
            neighbours = candidates.where(
                voters.ids[candidates.row] != doc_ids[candidates.query]
            ).first(k)
            toxic_votes, clean_votes = voters.votes(neighbours, len(batch))
            neighbour_counts = np.bincount(neighbours.query, minlength=len(batch))
            vote_cols = {
                "toxic": toxic_votes,
                "clean": clean_votes,
                "voters": neighbour_counts,
            }
            yield pa.record_batch(
                {"doc_id": doc_ids, "is_toxic": batch["is_toxic"], **vote_cols}
            )

    example_votes = examples.select("doc_id", "is_toxic", "text").mapInArrow(
        compute_votes,
        "doc_id bigint, is_toxic boolean, toxic double, clean double, voters bigint",
    )
    _, is_toxic, *votes, neighbour_counts = (
        column.to_numpy() for column in example_votes.toArrow().sort_by("doc_id")
    )
    return _PlattCalibrator(np.array(votes), neighbour_counts.sum(), is_toxic)
