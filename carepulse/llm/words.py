"""Words of many texts at once, as arrays of 64-bit hashes.

Texts arrive as Arrow arrays inside a Spark task. Word separators are ASCII bytes, so
words can be found in the UTF-8 bytes without decoding them: all texts of a batch are
joined in one buffer, and word starts, ends and hashes are computed for the whole
buffer by array operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE = np.arange(256)
# Words are runs of anything but space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
# Words are runs of ASCII digits, lower-case ASCII letters and any non-ASCII character.
PUNCTUATION = (_BYTE <= 0x2F) | ((_BYTE >= 0x3A) & (_BYTE <= 0x60)) | ((_BYTE >= 0x7B) & (_BYTE <= 0x7F))
_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)

# Texts are handled in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 4 << 20
# Words longer than this are hashed one by one.
_LONG_WORD = 256

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S = np.uint64(33)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes all output bits."""
    h = (h ^ (h >> _S)) * _M1
    h = (h ^ (h >> _S)) * _M2
    return h ^ (h >> _S)


def _hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, eight bytes at a time; `data` ends with 8 spare bytes."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))

    def part(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        unused = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
        return eights[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> unused)

    h = mix(mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) ^ part(starts, lengths))
    more = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD))
    done = 8
    while len(more):
        h[more] = mix(h[more] ^ part(starts[more] + done, lengths[more] - done))
        done += 8
        more = more[lengths[more] > done]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        h[i] = np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), "<u8")[0]
    return h


class Words:
    """The words of consecutive texts: `hashes`, byte `starts` and `lengths` in `data`;
    the words of text i are those from `bounds[i]` up to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool):
        joined = pc.binary_join_element_wise(pc.fill_null(texts, ""), " ", "").cast(pa.large_string())
        offsets = np.frombuffer(joined.buffers()[1], "<i8")[joined.offset : joined.offset + len(joined) + 1]
        raw = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if len(joined) else _NONE
        self.data = np.zeros(len(raw) + 8, np.uint8)
        self.data[: len(raw)] = _LOWER[raw] if lower else raw
        inside = np.zeros(len(raw) + 1, bool)
        inside[1:] = ~separators[self.data[: len(raw)]]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, ends = edges[0::2], edges[1::2]
        self.lengths = ends - self.starts
        self.hashes = _hash_words(self.data, self.starts, self.lengths)
        self.bounds = np.searchsorted(self.starts, offsets - offsets[0])


_NONE = np.zeros(0, np.uint8)


def blocks(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Cut a batch into blocks of whole texts of about BLOCK_BYTES and find their words;
    yields the position of each block's first text with its words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
        yield at, Words(texts.slice(at, to - at), separators, lower)
        at = to


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n consecutive words from each position (len(hashes) - n + 1 of them),
    put together from runs whose lengths are powers of two."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, size, out, done = hashes, 1, None, 0
    while True:
        if n & size:
            part = power[done : done + count]
            out = mix(part + np.uint64(n)) if out is None else mix(out * _M2 + part)
            done += size
        if size * 2 > n:
            return out
        power = mix(power[:-size] * _M1 + power[size:])
        size *= 2


def within(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions at which n consecutive words start that all belong to one text."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    skipped = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(len(skipped)) + skipped
