"""Tokenize text into word offsets in a shared buffer, to avoid allocating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import HASH_MULTIPLIERS, sliding_uint64, batch_by_size, mix64

_SPACE, _TAB, _RETURN = b" \t\r"
_BATCH_BYTES = 1 << 17
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words:
    """A sequence of words, each with one trailing space. Word ``i`` and its space are ``data[edges[i] : edges[i + 1]]``."""

    __slots__ = ("data", "edges")

    def __init__(self, data: bytes, edges: np.ndarray):
        self.data, self.edges = data, edges

    @classmethod
    def of(cls, phrases: Iterable[bytes]) -> "Words":
        """Build a word sequence from phrases, each of one or more words separated by single spaces."""
        data = b" ".join([b"", *phrases, b""])
        return cls(data, np.flatnonzero(np.frombuffer(data, np.uint8) == _SPACE) + 1)

    def __len__(self) -> int:
        return len(self.edges) - 1

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words from ``start`` to ``end`` (exclusive), separated by single spaces."""
        return self.data[self.edges.item(start) : self.edges.item(end) - 1]

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        starts = self.edges[:-1]
        lengths = np.diff(self.edges) - 1
        windows = sliding_uint64(self.data)
        hashes = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        over_8_bytes = np.flatnonzero(lengths > 8)
        starts = starts[over_8_bytes]
        lengths = lengths[over_8_bytes]
        hashes[over_8_bytes] += mix64(
            windows[starts + 8] & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
        )
        over_16_bytes = over_8_bytes[lengths > 16].tolist()
        hashes[over_16_bytes] = np.array(
            [xxh3_64_intdigest(self.phrase(i, i + 1)) for i in over_16_bytes], np.uint64
        )
        return mix64(hashes + HASH_MULTIPLIERS[0])

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, including their trailing spaces."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def split_words(texts: Iterable[bytes]) -> Iterator[Words]:
    """Split each text into words on ASCII whitespace."""
    for batch in batch_by_size(texts, lambda text: len(text) + 1, _BATCH_BYTES):
        yield from _split_batch(batch)


def _split_batch(texts: Sequence[bytes]) -> list[Words]:
    buffer = np.frombuffer(bytearray(b" ").join([b"", *texts, b""]), np.uint8)
    buffer[np.flatnonzero((buffer >= _TAB) & (buffer <= _RETURN))] = _SPACE
    is_space = buffer == _SPACE
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    buffer = np.delete(buffer, extra_spaces)
    text_offsets = text_offsets - np.searchsorted(extra_spaces, text_offsets)
    data = buffer.tobytes()
    word_offsets = np.flatnonzero(buffer == _SPACE) + 1
    first_word_indices = np.searchsorted(word_offsets, text_offsets, "right").tolist()
    return [
        Words(data, word_offsets[start : end + 1])
        for start, end in pairwise(first_word_indices)
    ]
