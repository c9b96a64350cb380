"""Words of text columns as 64-bit hashes, computed on whole Arrow batches.

Text operators compare words for equality far more often than they need their
letters. Hashing every word of a batch with a few array operations on its bytes
costs about as much as splitting the text, and leaves numbers that can be
sorted, looked up and combined without Python strings.

A-Z count as a-z everywhere. Two different words share a hash with a chance of
about 2**-64, which the operators treat as never.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 16
#: Of the GNU C library; other systems have nothing like it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _byte_values(is_word_byte) -> np.ndarray:
    """One odd 64-bit value per byte; 0 for bytes that separate words."""
    values = mix(np.arange(1, 257)) | np.uint64(1)
    values[65:91] = values[97:123]
    for byte in range(256):
        if not is_word_byte(byte):
            values[byte] = 0
    return values


#: Words are runs of anything but the six ASCII white-space characters.
SPACED = _byte_values(lambda b: b != 32 and not 9 <= b <= 13)
#: Words are runs of ASCII letters and digits and of characters beyond ASCII.
ALPHANUMERIC = _byte_values(lambda b: b >= 128 or chr(b).isalnum())


def release_memory() -> None:
    """Give back what a worker no longer uses, as it may wait long for its next task."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def in_slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """The batch in slices of about ``size`` bytes, which bounds what is made of each at a time.

    Workers outlive their tasks, so freed memory goes back to the system at the end.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // size)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        yield texts.slice(start, end - start)
    release_memory()


def hash_words(texts: pa.Array, byte_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words.

    The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``; a null
    text has none. Works through the batch in pieces that fit a processor cache, so
    memory stays near that of the text.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(bounds_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    counts = np.zeros(len(texts), np.int64)
    found = []
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _CHUNK_BYTES, "right")) - 1)
        rows = bounds[row : end + 1] - bounds[row]
        values = byte_values[data[bounds[row] : bounds[end]]]
        inside = np.flatnonzero(values)
        if len(inside):
            opens = np.empty(len(inside), bool)
            opens[0] = True
            np.not_equal(inside[1:], inside[:-1] + 1, out=opens[1:])
            row_starts = np.searchsorted(inside, rows[:-1])
            opens[row_starts[row_starts < len(inside)]] = True
            starts = np.flatnonzero(opens)
            lengths = np.diff(starts, append=len(inside))
            powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
            place = np.arange(len(inside)) - np.repeat(starts, lengths)
            found.append(mix(np.add.reduceat(values[inside] * powers[place], starts)))
            counts[row:end] = np.diff(np.searchsorted(inside[starts], rows))
        row = end
    hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
    return hashes, np.concatenate(([0], np.cumsum(counts)))


class Vocabulary:
    """A set of words, numbered, that is quick to find among very many others."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._flags = np.zeros(1 << 20, bool)
        self._flags[self._slots(self.hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & np.uint64(len(self._flags) - 1)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words that are all in the vocabulary."""
        return np.searchsorted(self.hashes, hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of words that are in the vocabulary, and their numbers."""
        maybe = np.flatnonzero(self._flags[self._slots(hashes)])
        numbers = self.numbers(hashes[maybe])
        known = numbers < len(self.hashes)
        known[known] = self.hashes[numbers[known]] == hashes[maybe[known]]
        return maybe[known], numbers[known]
