"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from receiptlens.llm.batches import flatten, ranges, split_batches
from receiptlens.llm.frames import select_document_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
# Larger batches reuse more word encodings but need more memory.
_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024
_CHUNKS_PER_BATCH = 1000

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Leading bytes of characters that may be whitespace or start a special token.
_UNSAFE_AFTER_SPACE = np.isin(
    np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Matches a space followed by a short Latin, Greek or Cyrillic word with no special tokens.
_PLAIN_WORD = r"^ [!-;=-~\x{C0}-\x{52F}][\n!-;=-~\x{C0}-\x{52F}]{0,60}$"


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 2048,
    eos_token_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``eos_token_id`` and chunk to ``capacity``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. It is read on the driver and sent to executors in the task closure.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be
    partial. Null or empty text produces one chunk containing only ``eos_token_id``. Duplicate rows
    produce duplicate chunks. Rows with a null id and extra columns are ignored. Empty input
    produces empty output.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    tokenizer_json = path.read_text(encoding="utf-8")
    ranks = _byte_level_ranks(json.loads(tokenizer_json))

    def generate_chunks(batches):
        encoder = _Encoder(tokenizer_json, ranks)
        rows = []
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                token_ids = np.append(token_ids, eos_token_id).astype(_TOKEN_ID_DTYPE)
                chunk_offsets = [
                    0,
                    *range(
                        (len(token_ids) - 1) % capacity + 1,
                        len(token_ids) + 1,
                        capacity,
                    ),
                ]
                for chunk_index, (start, end) in enumerate(pairwise(chunk_offsets)):
                    rows.append(
                        (
                            doc_id,
                            chunk_index,
                            start,
                            end - start,
                            token_ids[start:end].tobytes(),
                        )
                    )
                if len(rows) >= _CHUNKS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), _CHUNK_SCHEMA)
                    rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), _CHUNK_SCHEMA)

    return select_document_texts(docs).mapInArrow(generate_chunks, _CHUNK_COLUMNS)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for standard byte-level BPE with ids in merge order, else ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"][0] == "<" and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
    if not is_standard_bpe:
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        return None
    # Byte-level vocabularies store printable bytes as is and map the rest to U+0100 and above.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
    )
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }


class _Encoder:
    """Tokenizer wrapper that returns the same ids but encodes each distinct word once per batch.

    Byte-level BPE never merges across the space before a word, so texts can be split there. Plain
    words use the faster ``tiktoken`` merge loop with the same vocabulary. All other words, and all
    texts for other tokenizer types, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self._merger is None:
            yield from (
                np.array(self._ids(text.as_py()), _TOKEN_ID_DTYPE) for text in texts
            )
            return
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_UNSAFE_AFTER_SPACE[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        token_ids, starts, lengths = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        for start, end in pairwise(np.searchsorted(word_offsets, text_offsets)):
            yield token_ids[
                ranges(
                    starts[word_indices[start:end]], lengths[word_indices[start:end]]
                )
            ]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words``, plus each word's offset and token count."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        data, byte_offsets = flatten(words.filter(is_plain))
        plain_ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        plain_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[plain_ids]), byte_offsets, "right"
        )
        fallback_ids = [self._ids(word) for word in words.filter(~is_plain).to_pylist()]

        sort_order = np.argsort(~is_plain, kind="stable")
        starts, lengths = np.empty((2, len(words)), np.int64)
        lengths[sort_order] = np.append(
            np.diff(plain_offsets), list(map(len, fallback_ids))
        )
        starts[sort_order] = np.cumsum(lengths[sort_order]) - lengths[sort_order]
        return (
            np.append(
                plain_ids,
                np.fromiter(chain.from_iterable(fallback_ids), _TOKEN_ID_DTYPE),
            ),
            starts,
            lengths,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
