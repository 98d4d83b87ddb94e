"""Array helpers for the Arrow batches that a task receives."""

import ctypes
import platform
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays for this much text stay in the processor's cache.
BATCH_BYTES = 256 * 1024


def split_batches(batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES):
    """The rows in batches with about ``limit`` bytes of ``text``. No text is ever divided.

    After the last one, the memory that the work on them has freed goes back to the system.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // limit))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)
    _release_memory()


def _release_memory() -> None:
    """Python workers are reused, and their allocators would keep every task's peak for good."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` so that no key is divided between two of them."""
    held = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        last = np.flatnonzero(changes(*columns(batch, *keys)))[-1]
        if last:
            yield batch.slice(0, last)
        held = [batch.slice(last)]
    yield from held


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The named columns, which hold no nulls, as arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and the offsets where each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def changes(*keys: np.ndarray) -> np.ndarray:
    """True at the first position and wherever one of the ``keys`` differs from the one before."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def has_equal_neighbour(changed: np.ndarray) -> np.ndarray:
    """From :func:`changes`: whether a position belongs to a run of two or more."""
    return ~(changed & np.roll(changed, -1))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers, whose high bits are the best mixed."""
    return (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each ``data[start:end]``."""
    raw = data.tobytes()
    digest = xxhash.xxh3_64_intdigest
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([digest(raw[start:end]) for start, end in spans], np.uint64)
