"""Detect license texts and notices: find candidates by winnowing, verify by banded alignment."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from receiptlens.llm.batches import ranges, mix_hash64, split_batches
from receiptlens.llm.frames import select_document_texts
from receiptlens.llm.license_texts import TEMPLATES, Template
from receiptlens.llm.words import Words

NGRAM_SIZE = 3

# Alignment score for a matched word. A substitution, deletion or insertion costs 1.
_MATCH_REWARD = 2
# Short templates need near-exact matches to rule out passing mentions. The required coverage
# starts at 1 and drops by this much per template word, down to ``min_coverage``.
_TOLERANCE_PER_WORD = 1 / 50
_FILTER_BITS = 20
_SCAN_COLUMNS = (
    "doc_id bigint, "
    "matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {"license": "string", "coverage": "float64", "start": "int64", "end": "int64"}
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
    window: int = 4,
    band: int = 16,
) -> DataFrame:
    """Find the ``templates`` in ``docs`` (``doc_id``, ``text``), ignoring case and punctuation.

    An inverted index stores the minimum hash of every ``window`` consecutive word trigrams in each
    template. Every document trigram is looked up, and where enough hits fall on nearby diagonals,
    the template is aligned with the text, allowing a shift of up to ``band`` words. Short templates
    use a narrower window and band, and need a near-complete match. The index is serialized in the
    task closure, so no shuffle is needed.

    Returns one row per input row: ``doc_id`` and ``matches`` in text order, each with its
    ``license``, ``coverage`` (the fraction of template words matched, at least ``min_coverage``),
    ``start`` and ``end`` (code points, end exclusive). Overlaps are resolved by alignment score,
    then coverage, then template order. Null or empty texts have no matches, long texts are not
    truncated, and duplicate rows get the same result. Extra columns and rows with a null id are
    ignored. Empty input returns an empty DataFrame.
    """
    index = _TemplateIndex(templates, min_coverage, window, band)

    def scan_partition(batches):
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            matches = _select_non_overlapping(index.matches(words), len(words.hashes))
            first_words = [match.first for match in matches]
            last_words = [match.last for match in matches]
            rows = [[] for _ in range(len(batch))]
            for match, text_idx, span in zip(
                matches,
                words.text_of(first_words),
                words.spans(first_words, last_words),
            ):
                rows[text_idx].append(
                    (templates[match.template].license, match.coverage, *span)
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": pa.array(rows, _MATCHES_TYPE)}
            )

    return select_document_texts(docs).mapInArrow(scan_partition, _SCAN_COLUMNS)


class _Match(NamedTuple):
    first: int
    last: int
    template: int
    score: int
    coverage: float


class _TemplateIndex:
    """Sorted inverted index from winnowed fingerprints to their template and word position."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, window: int, band: int
    ):
        texts = Words.of(
            pa.array([template.text for template in templates], pa.string())
        )
        required = Words.of(
            pa.array([template.required for template in templates], pa.string())
        )
        self._words = [texts.in_text(i) for i in range(len(templates))]
        if not templates or min(map(len, self._words)) < NGRAM_SIZE:
            raise ValueError(
                f"templates of at least {NGRAM_SIZE} words each are needed"
            )
        self._required = [set(required.in_text(i)) for i in range(len(templates))]
        self._bands = [min(band, len(words) // 3) for words in self._words]
        self._needed = [
            max(min_coverage, 1 - _TOLERANCE_PER_WORD * len(words))
            for words in self._words
        ]

        ngrams = list(map(_hash_ngrams, self._words))
        winnowed = [
            winnow(hashes, min(window, 1 + len(hashes) // 4)) for hashes in ngrams
        ]
        self._min_hits = [1 + len(positions) // 10 for positions in winnowed]
        fingerprints = np.concatenate(
            [hashes[positions] for hashes, positions in zip(ngrams, winnowed)]
        )
        order = np.argsort(fingerprints)
        self._prints = fingerprints[order]
        self._template = np.repeat(np.arange(len(winnowed)), list(map(len, winnowed)))[
            order
        ]
        self._place = np.concatenate(winnowed)[order]
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[fingerprints >> (64 - _FILTER_BITS)] = True

    def matches(self, words: Words) -> Iterator[_Match]:
        aligned = set()
        for template_idx, text_idx, diagonal in self._candidates(words):
            if (template_idx, text_idx, diagonal) in aligned:
                continue
            template_words, band, text_words = (
                self._words[template_idx],
                self._bands[template_idx],
                words.in_text(text_idx),
            )
            band_words = text_words[
                max(diagonal - band, 0) : diagonal + len(template_words) + band
            ]
            if not self._required[template_idx].issubset(band_words):
                continue
            score, pairs = align(template_words, text_words, diagonal, band)
            aligned.update(
                (template_idx, text_idx, text_pos - template_pos)
                for template_pos, text_pos in pairs
            )
            coverage = len(pairs) / len(template_words)
            has_required = self._required[template_idx].issubset(
                template_words[pos] for pos, _ in pairs
            )
            if coverage >= self._needed[template_idx] and has_required:
                first, last = (
                    int(words.bounds[text_idx]) + pairs[i][1] for i in (0, -1)
                )
                yield _Match(first, last, template_idx, score, coverage)

    def _candidates(self, words: Words) -> list[list[int]]:
        """Return (template index, text index, start word offset) candidates, most hits first."""
        ngrams = _hash_ngrams(words.hashes)
        hit_pos = np.flatnonzero(
            self._may_hold[(ngrams >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        starts = np.searchsorted(self._prints, ngrams[hit_pos])
        posting_counts = (
            np.searchsorted(self._prints, ngrams[hit_pos], "right") - starts
        )
        hit_pos = np.repeat(hit_pos, posting_counts)
        posting_idx = ranges(starts, posting_counts)
        text_idx = words.text_of(hit_pos)
        diagonal = hit_pos - words.bounds[text_idx] - self._place[posting_idx]
        hits = np.column_stack([self._template[posting_idx], text_idx, diagonal])
        seeds, seed_hits = np.unique(hits, axis=0, return_counts=True)

        # Encode seeds as sorted integer keys, so counting hits within a band is a range query.
        keys = ((seeds[:, 0] * len(words.bounds) + seeds[:, 1]) << 32) + seeds[:, 2]
        band = np.take(self._bands, seeds[:, 0])
        prefix_sums = np.append(0, np.cumsum(seed_hits))
        starts = keys.searchsorted(keys - band)
        ends = keys.searchsorted(keys + band, "right")
        band_hits = prefix_sums[ends] - prefix_sums[starts]
        has_min_hits = band_hits >= np.take(self._min_hits, seeds[:, 0])
        return seeds[has_min_hits][
            np.argsort(-seed_hits[has_min_hits], kind="stable")
        ].tolist()


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash every n-gram of ``NGRAM_SIZE`` words."""
    hashes = words
    for offset in range(1, NGRAM_SIZE):
        hashes = mix_hash64(hashes[:-1]) + words[offset:]
    return hashes


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in every ``window`` (Schleimer et al., 2003)."""
    min_offsets = sliding_window_view(hashes, window).argmin(axis=1)
    return np.unique(min_offsets + np.arange(len(min_offsets)))


def align(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment of ``template`` and ``text`` (banded Smith-Waterman).

    Template word ``i`` must align within ``band`` words of text word ``diagonal + i``. Returns the
    score and the (template position, text position) pairs of the matched words.
    """
    band_offsets = np.arange(2 * band + 1)
    positions = diagonal - band + np.arange(len(template))[:, None] + band_offsets
    is_match = (text.take(positions, mode="clip") == template[:, None]) & (
        positions >= 0
    )
    is_match &= positions < len(text)
    match_scores = np.where(is_match, _MATCH_REWARD, -1)

    # Row ``i + 1`` is for template word ``i``. The last column is zero padding at the band edge.
    scores = np.zeros((len(template) + 1, len(band_offsets) + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        best = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] - 1), 0
        )
        row[:-1] = np.maximum.accumulate(best + band_offsets) - band_offsets

    row, column = map(int, np.unravel_index(scores.argmax(), scores.shape))
    score, pairs = int(scores[row, column]), []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                pairs.append((row, int(positions[row, column])))
        elif scores[row, column] == scores[row - 1, column + 1] - 1:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return score, pairs[::-1]


def _select_non_overlapping(matches: Iterator[_Match], words: int) -> list[_Match]:
    covered, selected = np.zeros(words, bool), []
    for match in sorted(
        matches, key=lambda match: (-match.score, -match.coverage, match.template)
    ):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected)
