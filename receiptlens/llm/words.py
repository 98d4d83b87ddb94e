"""Tokenize a batch of texts into words, ignoring case, punctuation and whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from receiptlens.llm.batches import flatten, hash_spans, sliding_uint64, mix_hash64

SPACE = ord(" ")

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
# Non-ASCII whitespace and punctuation in UTF-8, as (lead byte, max second byte, byte length).
# Covers U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_MULTIBYTE_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))
# Scripts written without spaces, as ranges of their first two bytes in UTF-8. Covers Thai
# and Lao, Myanmar, Khmer, and U+3040 to U+9FFF, which includes kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    (0xE0B8, 0xE0BB),
    (0xE180, 0xE182),
    (0xE19E, 0xE19F),
    (0xE381, 0xE9BF),
)


def flatten_lowercase(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text and append a space, then apply ``flatten``."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    return flatten(pc.binary_join_element_wise(lowercased, "", " "))


def replace_punctuation_with_spaces(data: np.ndarray) -> np.ndarray:
    """Return a copy of UTF-8 ``data`` with every whitespace and punctuation byte set to a space."""
    cleaned = np.frombuffer(
        bytearray(data).translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    for lead_byte, max_second_byte, byte_length in _MULTIBYTE_PUNCTUATION:
        offsets = np.flatnonzero(data == lead_byte)
        offsets = offsets[data[offsets + 1] <= max_second_byte]
        cleaned[offsets[:, None] + np.arange(byte_length)] = SPACE
    return cleaned


@dataclass(frozen=True)
class Words:
    """Alphanumeric tokens of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    In scripts written without spaces, each character counts as a word.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    _data: np.ndarray
    _text_starts: np.ndarray
    _byte_spans: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_starts = flatten_lowercase(texts)
        word_boundaries = np.flatnonzero(
            np.diff(replace_punctuation_with_spaces(data) != SPACE, prepend=False)
        )
        word_boundaries = _split_unspaced_characters(data, word_boundaries)
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            _hash_words(data, starts, ends),
            bounds,
            data,
            text_starts,
            word_boundaries.reshape(-1, 2),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in ``word_indices``."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def in_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at ``text_index``."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def spans(
        self, first_indices: list[int], last_indices: list[int]
    ) -> list[tuple[int, int]]:
        """Return the ``[start, end)`` code point offsets of each word range within its text."""
        if not first_indices:
            return []
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_offsets = to_code_point_offsets(
            self._text_starts[self.text_of(first_indices)]
        )
        starts = (
            to_code_point_offsets(self._byte_spans[first_indices, 0]) - text_offsets
        )
        ends = to_code_point_offsets(self._byte_spans[last_indices, 1]) - text_offsets
        return list(zip(starts.tolist(), ends.tolist()))


def _split_unspaced_characters(
    data: np.ndarray, word_boundaries: np.ndarray
) -> np.ndarray:
    """Add word boundaries on both sides of every character from a script without spaces."""
    multibyte_starts = np.flatnonzero(data >= 0xE0)
    prefixes = data[multibyte_starts].astype(np.int32) << 8 | data[multibyte_starts + 1]
    unspaced_starts = multibyte_starts[
        np.any(
            [
                (low <= prefixes) & (prefixes <= high)
                for low, high in _UNSPACED_SCRIPT_RANGES
            ],
            axis=0,
        )
    ]
    if not len(unspaced_starts):
        return word_boundaries
    new_boundaries = np.setdiff1d(
        np.append(unspaced_starts, unspaced_starts + 3), word_boundaries
    )
    return np.sort(np.concatenate([word_boundaries, new_boundaries, new_boundaries]))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words by their first and last 8 bytes; rare words over 16 bytes are hashed one by one."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    prefixes = windows[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    hashes = mix_hash64(mix_hash64(prefixes) + lengths.astype(np.uint64))
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = mix_hash64(
        mix_hash64(hashes[over_8_bytes] ^ windows[ends[over_8_bytes] - 8])
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    hashes[over_16_bytes] = hash_spans(data, starts[over_16_bytes], ends[over_16_bytes])
    return hashes
