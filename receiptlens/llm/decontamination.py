"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_list,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from receiptlens.llm import latent
from receiptlens.llm.batches import changes, ranges, mix_hash64, split_batches
from receiptlens.llm.frames import (
    select_document_texts,
    column_or_null,
    union,
    sanitize_text,
)
from receiptlens.llm.latent import PADDING, PASSAGE_WORDS, LatentSpace, Passages
from receiptlens.llm.words import Words
from receiptlens.scratch import create_small_dataframe, materialize_as_parquet

_MATCH_COLUMNS = (
    "doc_id bigint, item_id bigint, evidence string, overlap double, answer_overlap double, "
    "cosine double, start bigint, end bigint"
)

# Each passage is indexed by the rarest _INDEXED_FRACTION of its words. A window retrieves a passage
# if it contains at least _MIN_MATCH_FRACTION of those indexed words.
_INDEXED_FRACTION = 0.6
_MIN_MATCH_FRACTION = 0.3
_POSTINGS_PER_BATCH = 1 << 18

_TEXT_FIELDS = ("text", "answer")


@dataclass(frozen=True)
class SearchSettings:
    """Settings for candidate retrieval and verification. Word overlaps are IDF-weighted fractions.

    ``rank``: number of dimensions in the latent space.
    ``min_cosine``: minimum cosine similarity between a candidate window and an item's passage.
    ``min_overlap``: minimum in-order overlap with an item for a *copy*.
    ``min_paraphrase_overlap``, ``min_answer_overlap``: minimum in-order overlap with the item and
    minimum unordered overlap with its answer. A *paraphrase* requires both.
    ``min_excerpt_words``: minimum number of consecutive item words for an *excerpt*.
    ``min_item_words``: shorter items must match in full and verbatim (evidence *exact*), because
    partial matches would occur by chance.
    ``block_bytes``: approximate size of the benchmark block held by each task. Larger benchmarks
    take multiple passes over the corpus, with identical results.
    ``use_index``: if false, compare every window with every passage.
    """

    rank: int = 128
    min_cosine: float = 0.36
    min_overlap: float = 0.7
    min_paraphrase_overlap: float = 0.5
    min_answer_overlap: float = 0.6
    min_excerpt_words: int = 13
    min_item_words: int = 6
    block_bytes: int = 4 * 1024 * 1024
    use_index: bool = True
    seed: int = 42


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Search all ``docs`` (``doc_id``, ``text``) for ``benchmark`` items (``item_id``, ``text``).

    Term weights and the latent space are computed from every passage in the corpus.

    Each 32-word sliding window (stride 16) is looked up in an inverted index of the items' 16-word
    passages, keyed by their rarest words. Every retrieved passage with high cosine similarity in
    the latent space becomes a candidate, with no top-k limit. Candidates are verified using the
    longest common subsequence of the item and the text around the window, and the overlap with the
    item's ``answer``. If that column is missing or empty, the last quarter of the item is used
    instead. Matching ignores case and punctuation. In scripts without spaces, each character
    counts as a word.

    Returns one row per input row, with ``doc_id`` and ``matches`` (one per matched item, sorted by
    ``item_id``). Each match has ``evidence``, ``overlap``, ``answer_overlap``, ``cosine``,
    ``start`` and ``end`` (code point offsets, end exclusive). Ties go to the earliest occurrence.
    Null or empty texts and items never match, and long ones are not truncated. Rows with the same
    id get the same matches. Rows without an id and extra columns are ignored. An empty corpus
    produces no rows, and an empty benchmark produces no matches.
    """
    texts = select_document_texts(docs)
    idf, n_passages = latent.compute_idf(texts)
    match_dfs = [create_small_dataframe(docs.sparkSession, [], _MATCH_COLUMNS)]
    if blocks := _split_benchmark(benchmark, settings.block_bytes):
        space = _fit_latent_space(union(blocks), texts, n_passages, idf, settings)
        for block in blocks:
            searcher = _BenchmarkSearcher(
                _BenchmarkItems(block.toArrow(), settings), space, settings
            )
            match_dfs.append(
                materialize_as_parquet(
                    texts.mapInArrow(searcher.run, _MATCH_COLUMNS), "matches"
                )
            )

    match = struct(*match_dfs[0].columns[1:])
    best_match = max_by(match, struct("overlap", -F.col("start"), "cosine")).alias(
        "match"
    )
    by_item_df = union(match_dfs).groupBy("doc_id", "item_id").agg(best_match)
    matches_df = by_item_df.groupBy("doc_id").agg(
        array_sort(collect_list("match")).alias("matches")
    )
    return texts.join(matches_df, "doc_id", "left").select(
        "doc_id", coalesce("matches", array()).alias("matches")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark into blocks small enough to send to every task."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), "text", column_or_null(benchmark, "answer")
    )
    items = items.withColumns(
        {name: sanitize_text(name) for name in ("text", "answer")}
    )
    items = items.where(F.col("item_id").isNotNull())
    n_bytes = items.agg(
        F.sum(16 + octet_length("text") + octet_length("answer"))
    ).first()[0]
    n_blocks = -(-(n_bytes or 0) // block_bytes)
    return [
        items.where(pmod(xxhash64(*items.columns), n_blocks) == i)
        for i in range(n_blocks)
    ]


class _BenchmarkItems:
    """Tokenised benchmark items split into passages, with the last aligned to the item's end."""

    def __init__(self, table: pa.Table, settings: SearchSettings):
        self.ids = table["item_id"].to_numpy()
        self._texts, self._answers = (
            Words.of(table[col].combine_chunks()) for col in _TEXT_FIELDS
        )
        words = self._texts
        lengths = np.diff(words.bounds)
        counts = np.where(
            lengths >= settings.min_item_words, -(-lengths // PASSAGE_WORDS), 0
        )
        self.item = np.repeat(np.arange(len(table)), counts)
        max_offsets = np.maximum(lengths[self.item] - PASSAGE_WORDS, 0)
        self.offset = np.minimum(
            ranges(np.zeros_like(counts), counts) * PASSAGE_WORDS, max_offsets
        )
        positions = (words.bounds[self.item] + self.offset)[:, None] + np.arange(
            PASSAGE_WORDS
        )
        in_bounds = positions < words.bounds[self.item + 1, None]
        terms = np.full(positions.shape, PADDING, np.int32)
        terms[in_bounds] = latent.hashes_to_terms(words.hashes[positions[in_bounds]])
        self.in_order = terms
        self.passages = latent.distinct_terms(terms)
        self.repeats = _count_prior_occurrences(terms)
        self.filled = in_bounds.mean(axis=1)
        self.short = np.flatnonzero((lengths > 0) & (counts == 0))

    def words(self, item: int) -> np.ndarray:
        return self._texts.in_text(item)

    def answer(self, item: int) -> np.ndarray:
        answer_words = self._answers.in_text(item)
        item_words = self.words(item)
        return (
            answer_words
            if len(answer_words)
            else item_words[len(item_words) * 3 // 4 :]
        )


def _fit_latent_space(
    items: DataFrame,
    texts: DataFrame,
    n_passages: int,
    idf: np.ndarray,
    settings: SearchSettings,
) -> LatentSpace:
    """Fit on the item vocabulary (no other terms can match), weighting items and corpus equally."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield latent.to_record_batch(
                _BenchmarkItems(pa.table(batch), settings).passages
            )

    item_passages = materialize_as_parquet(
        items.mapInArrow(extract_passages, "terms array<int>"), "item-passages"
    )
    # Terms are 20-bit hashes, which bounds how many are collected to the driver.
    terms = item_passages.select(explode("terms")).distinct().toArrow()[0].to_numpy()
    n_item_passages = item_passages.count()
    vocabulary = np.setdiff1d(terms, PADDING)
    corpus_weight = min(1.0, n_item_passages / max(n_passages, 1))
    return latent.fit_latent_space(
        item_passages.withColumn("weight", lit(1.0)),
        n_item_passages,
        vocabulary,
        idf,
        settings.rank,
        settings.seed,
        texts,
        corpus_weight,
    )


def _count_prior_occurrences(terms: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each term within its row."""
    positions = np.arange(terms.shape[1], dtype=np.int32)
    sorted_terms, order = np.divmod(
        np.sort(terms * len(positions) + positions), len(positions)
    )
    is_first = np.diff(sorted_terms, prepend=-1) != 0
    repeats = np.empty(terms.shape, np.int8)
    np.put_along_axis(
        repeats, order, positions - np.maximum.accumulate(positions * is_first, 1), 1
    )
    return repeats


def _build_occurrence_keys(terms: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Key each term occurrence separately, so repetitive passages match only repetitive text."""
    return np.where(terms == PADDING, PADDING, (terms + repeats) % PADDING)


class _PassageIndex:
    """An inverted index of benchmark passages, keyed by their rarest words."""

    def __init__(self, passages: np.ndarray, idf: np.ndarray):
        repeats = _count_prior_occurrences(passages)
        rarest_first = np.argsort(-idf[passages] * (1 + repeats), kind="stable")
        n_indexed = np.ceil(_INDEXED_FRACTION * (passages != PADDING).sum(axis=1))
        passage, rank = np.nonzero(np.arange(PASSAGE_WORDS) < n_indexed[:, None])
        keys = _build_occurrence_keys(passages, repeats)[
            passage, rarest_first[passage, rank]
        ]
        self._postings = passage[np.argsort(keys, kind="stable")].astype(np.int32)
        self._bounds = np.append(0, np.bincount(keys, minlength=PADDING + 1)).cumsum(
            dtype=np.int32
        )
        self._needed = np.ceil(_MIN_MATCH_FRACTION * n_indexed)
        self._fewest_needed = int(self._needed.min(initial=PASSAGE_WORDS))

    def look_up(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window, passage) index pairs that share enough indexed words."""
        keys = _build_occurrence_keys(windows, _count_prior_occurrences(windows))
        offsets = self._bounds[keys]
        counts = self._bounds[keys + 1] - offsets
        split_points = np.flatnonzero(
            changes(counts.sum(axis=1).cumsum() // _POSTINGS_PER_BATCH)
        )
        for start, end in pairwise([*split_points, len(windows)]):
            window, passage, hit_counts = self._meetings(
                offsets[start:end], counts[start:end]
            )
            is_candidate = hit_counts >= self._needed[passage]
            yield start + window[is_candidate], passage[is_candidate]

    def _meetings(
        self, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (window, passage, hit count) for pairs that reach the lowest passage threshold."""
        n_passages = len(self._needed)
        min_hits = self._fewest_needed
        # Sorting dominates the runtime, and 32-bit integers halve its cost.
        dtype = np.int32 if len(counts) * n_passages < 2**31 else np.int64
        pairs = np.repeat(
            np.arange(len(counts), dtype=dtype) * n_passages, counts.sum(axis=1)
        )
        pairs += self._postings.take(ranges(offsets.ravel(), counts.ravel()))
        pairs.sort()
        shifted = pairs[min_hits - 1 :]
        pairs, extra_hits = np.unique(
            shifted[shifted == pairs[: len(shifted)]], return_counts=True
        )
        return *np.divmod(pairs, n_passages), extra_hits + min_hits - 1


class _ShortItemIndex:
    """An exact-match index of short items, keyed by word count and n-gram hash."""

    def __init__(self, items: _BenchmarkItems):
        self._by_length = defaultdict(dict)
        for item in items.short.tolist():
            *_, [ngram_hash] = _iter_ngram_hashes(
                words := items.words(item), len(words)
            )
            self._by_length[len(words)].setdefault(ngram_hash, []).append(item)

    def find(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document, item, first word, last word) indices, in occurrence order per item."""
        max_length = max(self._by_length, default=0)
        for length, hashes in enumerate(
            _iter_ngram_hashes(words.hashes, max_length), start=1
        ):
            items_by_hash = self._by_length.get(length, {})
            starts = np.flatnonzero(
                np.isin(hashes, np.fromiter(items_by_hash, np.uint64))
            )
            for start, doc in zip(starts.tolist(), words.text_of(starts).tolist()):
                if start + length <= words.bounds[doc + 1]:
                    first = start - words.bounds[doc]
                    for item in items_by_hash[hashes[start]]:
                        yield doc, item, first, first + length - 1


def _iter_ngram_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams for each n from 1 to ``max_length``."""
    ngram_hashes = word_hashes
    for length in range(1, max_length + 1):
        yield ngram_hashes
        ngram_hashes = mix_hash64(ngram_hashes[:-1]) + word_hashes[length:]


class _Match(NamedTuple):
    evidence: str
    overlap: float
    answer_overlap: float
    first: int
    last: int


class _Wording(NamedTuple):
    """Word hashes and their IDF weights, normalised to sum to 1."""

    words: list[int]
    shares: list[float]

    @classmethod
    def of(cls, words: np.ndarray, idf: np.ndarray) -> "_Wording":
        weights = idf[latent.hashes_to_terms(words)].astype(float)
        return cls(words.tolist(), (weights / weights.sum()).tolist())

    def found_in(self, words: set[int]) -> tuple[bytes, float]:
        """Return a mask of the words present in ``words``, and their total normalised weight."""
        mask = bytes(map(words.__contains__, self.words))
        return mask, round(sum(compress(self.shares, mask)), 4)


class _BenchmarkSearcher:
    """Searches batches of documents for one block of benchmark items."""

    def __init__(
        self, items: _BenchmarkItems, space: LatentSpace, settings: SearchSettings
    ):
        self._items = items
        self._space = space
        self._settings = settings
        idf = space.idf
        self._index = _PassageIndex(items.in_order, idf)
        self._short = _ShortItemIndex(items)
        self._wordings = {}
        queries = space.project(items.passages)
        # Projection shrinks a passage's norm, so rescale it to restore a self-similarity of 1.
        # Also boost short items to the score that a full passage would get within a window.
        squared_norms = np.maximum((queries * queries).sum(axis=1), 1e-9)
        scale = latent.compute_tfidf_norms(items.passages, idf) / (
            squared_norms * np.sqrt(items.filled)
        )
        self._queries = (queries * scale[:, None]).astype(np.float32)

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, best_matches = Words.of(batch["text"]), {}
            for doc, item, start, cosine in self.candidates(words):
                overlap = (
                    best_matches[doc, item][0].overlap
                    if (doc, item) in best_matches
                    else 0
                )
                match = overlap < 1 and self._check(
                    words.in_text(doc), item, start, overlap
                )
                if match and match.overlap > overlap:
                    best_matches[doc, item] = match, cosine
            for doc, item, first, last in self._short.find(words):
                best_matches.setdefault(
                    (doc, item), (_Match("exact", 1.0, 1.0, first, last), 1.0)
                )
            if best_matches:
                yield self._as_batch(batch["doc_id"].to_pylist(), words, best_matches)

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document, item, estimated start word, cosine similarity) for each candidate.

        Candidates with the same document, item and start would be verified identically, so each
        lookup batch is deduplicated on that key, keeping the first.
        """
        passages = Passages.of(words)
        doc = np.repeat(np.arange(len(passages.bounds) - 1), np.diff(passages.bounds))
        is_last = np.roll(changes(doc), -1)
        windows, ordered_windows = (
            _build_passage_windows(x, is_last)
            for x in (passages.terms, passages.in_order)
        )
        for window, passage in self._pairs(ordered_windows):
            unique_idx, inverse = np.unique(window, return_inverse=True)
            vectors = self._space.project(windows[unique_idx])
            vectors /= latent.compute_tfidf_norms(windows[unique_idx], self._space.idf)[
                :, None
            ]
            cosines = np.einsum("pd,pd->p", vectors[inverse], self._queries[passage])
            hits = np.flatnonzero(cosines >= self._settings.min_cosine)
            if self._settings.use_index:
                hits = hits[
                    self._has_enough(ordered_windows[window[hits]], passage[hits])
                ]
            window, passage = window[hits], passage[hits]
            starts = (window - passages.bounds[doc[window]]) * PASSAGE_WORDS
            keys = (
                doc[window],
                self._items.item[passage],
                starts - self._items.offset[passage],
            )
            order = np.lexsort(keys)
            first_idx = np.sort(order[changes(*(key[order] for key in keys))])
            yield from zip(
                *(column[first_idx].tolist() for column in (*keys, cosines[hits]))
            )

    def _pairs(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self._settings.use_index:
            return self._index.look_up(windows)
        passages = np.arange(len(self._queries))
        return (
            (np.full(len(passages), window), passages) for window in range(len(windows))
        )

    def _has_enough(self, windows: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Flag the pairs that pass a relaxed lower bound on the overlap of a match's best passage.

        A window needs nearly the overlap of a paraphrase, or half an excerpt of consecutive words.
        """
        settings = self._settings
        terms = self._items.in_order[passages]
        term_counts = np.zeros(terms.shape, np.int8)
        for column in windows.T:
            term_counts += terms == column[:, None]
        present = (term_counts > self._items.repeats[passages]) & (terms != PADDING)
        weights = self._space.idf[terms]
        positions = np.arange(1, PASSAGE_WORDS + 1)
        overlap = (weights * present).sum(axis=1) / weights.sum(axis=1)
        run_lengths = positions - np.maximum.accumulate(positions * ~present, axis=1)
        min_overlap = 0.8 * min(settings.min_overlap, settings.min_paraphrase_overlap)
        min_run_length = min(settings.min_excerpt_words / 2, PASSAGE_WORDS)
        return (overlap >= min_overlap) | (run_lengths >= min_run_length).any(axis=1)

    def _check(
        self, doc_words: np.ndarray, item: int, start: int, best_overlap: float
    ) -> _Match | None:
        if item not in self._wordings:
            parts = self._items.words(item), self._items.answer(item)
            self._wordings[item] = [
                _Wording.of(words, self._space.idf) for words in parts
            ]
        (target, answer), settings = self._wordings[item], self._settings
        margin = len(target.words) // 2
        end = start + PASSAGE_WORDS + len(target.words) + margin + len(answer.words)
        start = max(start - margin, 0)
        region = doc_words[start:end].tolist()

        # Unordered overlap is an upper bound on LCS overlap and prunes most candidates.
        present, upper_bound = target.found_in(region_words := set(region))
        if upper_bound <= best_overlap:
            return None
        may_overlap = upper_bound >= min(
            settings.min_overlap, settings.min_paraphrase_overlap
        )
        if not may_overlap and b"\1" * settings.min_excerpt_words not in present:
            return None
        item_idx, region_idx = longest_common_subsequence(target.words, region)
        if len(item_idx) < settings.min_item_words:
            return None
        overlap = round(sum(target.shares[pos] for pos in item_idx), 4)
        _, answer_overlap = answer.found_in(region_words)
        has_answer = answer_overlap >= settings.min_answer_overlap
        if overlap >= settings.min_overlap:
            evidence = "copy"
        elif overlap >= settings.min_paraphrase_overlap and has_answer:
            evidence = "paraphrase"
        elif _has_consecutive_matches(item_idx, region_idx, settings.min_excerpt_words):
            evidence = "excerpt"
        else:
            return None
        return _Match(
            evidence,
            overlap,
            answer_overlap,
            start + region_idx[0],
            start + region_idx[-1],
        )

    def _as_batch(
        self, doc_ids: list[int], words: Words, matches: dict
    ) -> pa.RecordBatch:
        first_idx = [
            words.bounds[doc] + match.first for (doc, _), (match, _) in matches.items()
        ]
        last_idx = [
            words.bounds[doc] + match.last for (doc, _), (match, _) in matches.items()
        ]
        spans = words.spans(first_idx, last_idx)
        return pa.RecordBatch.from_pylist(
            [
                {
                    "doc_id": doc_ids[doc],
                    "item_id": self._items.ids[item],
                    "evidence": match.evidence,
                    "overlap": match.overlap,
                    "answer_overlap": match.answer_overlap,
                    "cosine": round(min(cosine, 1.0), 3),
                    "start": start,
                    "end": end,
                }
                for ((doc, item), (match, cosine)), (start, end) in zip(
                    matches.items(), spans
                )
            ]
        )


def _build_passage_windows(passages: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Concatenate each passage with the next, or with padding if it is last in its document."""
    return np.hstack(
        [passages, np.where(is_last[:, None], PADDING, np.roll(passages, -1, axis=0))]
    )


def longest_common_subsequence(left: list, right: list) -> tuple[list[int], list[int]]:
    """Return the indices of a longest common subsequence (LCS) in both lists.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). Each row of the dynamic
    programming table is one integer, whose zero bits mark where the LCS length increases.
    """
    match_masks = defaultdict(int)
    for pos, word in enumerate(left):
        match_masks[word] |= 1 << pos
    full_mask = (1 << len(left)) - 1
    rows = [full_mask]
    shared_idx = [pos for pos, word in enumerate(right) if word in match_masks]
    for pos in shared_idx:
        matched = rows[-1] & match_masks[right[pos]]
        rows.append(((rows[-1] + matched) | (rows[-1] - matched)) & full_mask)

    def get_lcs_length(row: int, col: int) -> int:
        return col - (rows[row] & ((1 << col) - 1)).bit_count()

    left_idx, right_idx, col = [], [], len(left)
    lcs_len = get_lcs_length(-1, col)
    row = next(
        row for row in range(lcs_len, len(rows)) if get_lcs_length(row, col) == lcs_len
    )
    while len(left_idx) < lcs_len:
        if left[col - 1] == right[shared_idx[row - 1]]:
            row, col = row - 1, col - 1
            left_idx.append(col)
            right_idx.append(shared_idx[row])
        elif rows[row] >> (col - 1) & 1:
            col -= 1
        else:
            row -= 1
    return left_idx[::-1], right_idx[::-1]


def _has_consecutive_matches(
    left_idx: list[int], right_idx: list[int], length: int
) -> bool:
    """Return whether at least ``length`` matched words are consecutive in both sequences."""
    endpoints = zip(
        left_idx, right_idx, left_idx[length - 1 :], right_idx[length - 1 :]
    )
    return any(
        last_a - a == last_b - b == length - 1 for a, b, last_a, last_b in endpoints
    )
