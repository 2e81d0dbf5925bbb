"""Word and shingle hashes of many texts at once, on numpy arrays.

Texts are UTF-8 bytes. Words are runs of bytes other than space and 0x09-0x0D,
with A-Z lower-cased; every other character counts as it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20
# For work that takes hundreds of bytes of memory per byte of text.
SMALL_SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE`` to the powers 0..n-1 modulo 2**64, and their inverses."""
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; equal bytes hash alike.

    Spans are sorted by start and may overlap. Work memory follows
    ``SLICE_BYTES`` or the longest span, not the length of ``data``.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = int(starts[done])
        stop = max(done + 1, int(np.searchsorted(starts, low + SLICE_BYTES)))
        high = int(ends[done:stop].max())
        up, down = _powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[done:stop] - low, ends[done:stop] - low
        out[done:stop] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        done = stop
    return mix64(out)


@dataclass
class Words:
    """Words of several texts laid end to end.

    ``data`` holds the joined lower-cased bytes, ``starts`` and ``ends`` the
    words in it, and ``bounds[i]:bounds[i + 1]`` the words of text ``i``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def words_of(texts: list[bytes], lower: bool = True) -> Words:
    joined = b"\n" + b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_starts = np.concatenate([[1], 1 + np.cumsum(sizes)])
    starts = edges[0::2]
    return Words(data, starts, edges[1::2], np.searchsorted(starts, text_starts), text_starts)


def shingle_hashes(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as the one shingle; a
    text without words has none.
    """
    factors = mix64(np.arange(1, size + 1, dtype=np.uint64)) | U64(1)
    n = len(word_hashes)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for j in range(size if len(runs) else 0):
        runs += word_hashes[j : j + len(runs)] * factors[j]
    runs = mix64(runs + U64(size))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            out.append(mix64((word_hashes[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + U64(b - a)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def utf8_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes, null as None."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def small_batches(batches: Iterable[pa.RecordBatch], name: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts add up to about ``size`` bytes, so
    that a task's memory does not follow the session's batch size."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(name)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(lengths), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_slices(batch: pa.RecordBatch, name: str, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, list[bytes | None]]]:
    """Consecutive row ranges of a batch with their texts, as in ``small_batches``."""
    start = 0
    for part in small_batches([batch], name, size):
        yield start, start + len(part), utf8_column(part, name)
        start += len(part)
