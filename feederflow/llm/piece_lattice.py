"""SentencePiece encoding with the N best segmentations, and exact decoding.

A text's piece lattice has an edge for every vocabulary piece at every place.
A forward Viterbi pass gives the best score from the start to each place. Used
as the estimate of a search that walks back from the end, these scores are
exact, so A-star reaches complete segmentations in falling order of score and
expands nothing that is not part of one of the N best.

Between two bytes that are neighbours in no piece the lattice has a single place
to pass, so it falls apart into words. The forward pass runs once per distinct word, for many words
together, and also tells how much the second-best way through the word loses.
Only the words with the smallest loss can differ between a text's N best
segmentations; the search walks through those and takes the others as they are.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.llm.hashing import small_batches, span_hashes, utf8_column

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_HASH_BITS = 22
_MOST_WORDS = 400_000
NONE = -1e30


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (the word-start mark is a space), their scores, and the
    ids of the 256 byte pieces that spell characters without a piece."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: list[int]
    unknown_score: float

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, scores, byte_ids = [], [], [0] * 256
        for i in range(model.get_piece_size()):
            name, usable = model.id_to_piece(i), not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            if model.is_byte(i):
                byte_ids[int(name[1:-1], 16)] = i
                pieces.append(bytes([int(name[1:-1], 16)]))
            else:
                pieces.append(name.replace("▁", " ").encode() if usable else b"")
            scores.append(model.get_score(i) if usable and not model.is_byte(i) else NONE)
        lowest = min(s for s in scores if s > -1e6)  # below that are scores of pieces to be avoided
        return cls(pieces, np.array(scores), byte_ids, lowest - 10.0)


def _hash(text: bytes) -> int:
    value = 0
    for b in text:
        value = (value * int(_FACTOR) + int(_BYTE[b])) % 2**64
    return value


class PieceLattice:
    """Segmentations of words, kept for up to ``_MOST_WORDS`` words met so far.

    Words are looked up by hash in a table with one place per hash prefix; a
    word that lost its place to another is segmented again.
    """

    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        self.by_bytes = {p: i for i, p in enumerate(v.pieces) if p and v.scores[i] > NONE}
        hashes = np.array([_hash(p) for p in self.by_bytes], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(list(self.by_bytes.values()), np.int32)[order]
        self.maybe = np.zeros(1 << _HASH_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _HASH_BITS)] = True
        self.lengths = sorted({len(p) for p in self.by_bytes} | {1, 2, 3, 4})
        self.inner = np.zeros((256, 256), bool)  # byte pairs inside some piece or character
        for piece in self.by_bytes:
            self.inner[list(piece[:-1]), list(piece[1:])] = True
        self.inner[:, 0x80:0xC0] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(1 << _HASH_BITS, np.uint64), np.zeros(1 << _HASH_BITS, np.int32)
        self.lattices: dict[bytes, tuple] = {}
        self.flat, self.first, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.score, self.loss = np.empty(0), np.empty(0)

    def _numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of words in the arrays, after segmenting those that are new."""
        if len(self.count) > _MOST_WORDS:
            self._forget()
        hashes = span_hashes(data, starts, ends)
        slot = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        out = self.place[slot].astype(np.int64)
        missing = np.flatnonzero(self.known[slot] != hashes)
        if len(missing):
            names, one, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            one = missing[one]
            sizes = ends[one] - starts[one]
            numbers = np.empty(len(one), np.int64)
            order = np.argsort(sizes, kind="stable")
            cuts = np.flatnonzero(np.diff(np.maximum(sizes[order], 3))) + 1
            for group in np.split(order, cuts):
                width = int(sizes[group].max())
                for part in np.array_split(group, -(-len(group) * width // (1 << 18))):
                    inside = starts[one[part]] + np.arange(width)[:, None]
                    letters = np.where(np.arange(width)[:, None] < sizes[part], data[np.minimum(inside, len(data) - 1)], 0)
                    numbers[part] = len(self.count) + np.arange(len(part))
                    self._solve(letters.astype(np.uint8), sizes[part])
            out[missing] = numbers[back]
            slot = (names >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
            self.known[slot], self.place[slot] = names, numbers
        return out

    def _edges(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each edge length: piece id (or -2 for a spelt character, -1 for none) and score, by start and word."""
        v, width = self.vocabulary, len(data)
        lead = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        value = np.zeros(data.shape, np.uint64)
        for length in range(1, min(width, self.lengths[-1]) + 1):
            value = value[: width - length + 1] * _FACTOR + _BYTE[data[length - 1 :]]
            if length not in self.lengths:
                continue
            ids, flat = np.full(value.shape, -1, np.int32), value.reshape(-1)
            hit = np.flatnonzero(self.maybe[flat >> np.uint64(64 - _HASH_BITS)])
            at = np.minimum(np.searchsorted(self.hashes, flat[hit]), len(self.hashes) - 1)
            ids.reshape(-1)[hit] = np.where(self.hashes[at] == flat[hit], self.ids[at], -1)
            scores = np.where(ids >= 0, v.scores[ids], NONE)
            if length <= 4:
                own = (lead[: len(value)] == length) & (ids < 0)
                ids[own], scores[own] = -2, v.unknown_score
            yield length, ids, scores

    def _solve(self, data: np.ndarray, sizes: np.ndarray) -> None:
        """Segment the words in the columns of ``data``."""
        width, n = data.shape
        edges = {length: (ids, scores) for length, ids, scores in self._edges(data)}
        forward, back = np.full((width + 1, n), 2 * NONE), np.full((width + 1, n), 2 * NONE)
        came = np.zeros((width + 1, n), np.int32)
        forward[0] = 0
        for p in range(1, width + 1):
            for length, (_, scores) in edges.items():
                if length <= p:
                    total = forward[p - length] + scores[p - length]
                    came[p] = np.where(total > forward[p], length, came[p])
                    np.maximum(forward[p], total, out=forward[p])
        columns = np.arange(n)
        back[sizes, columns] = 0
        for p in range(width - 1, -1, -1):
            for length, (_, scores) in edges.items():
                if p + length <= width:
                    np.maximum(back[p], scores[p] + back[p + length], out=back[p], where=p + length <= sizes)
        best = forward[sizes, columns]
        used = np.zeros((width + 1, n), np.int32)
        place, taken = sizes.copy(), []
        while (live := np.flatnonzero(place > 0)).size:
            length = came[place[live], live]
            start = place[live] - length
            used[start, live] = length
            taken.append((live, start, length))
            place[live] = start
        second = np.full(n, 4 * NONE)
        for length, (_, scores) in edges.items():
            through = forward[: width - length + 1] + scores + back[length:]
            np.maximum(second, np.where(used[: width - length + 1] == length, 4 * NONE, through).max(axis=0), out=second)
        word, start, length = (np.concatenate(x) for x in zip(*taken, strict=True))
        order = np.argsort(word * (width + 1) + start)
        word, start, length = word[order], start[order], length[order]
        ids = np.empty(len(word), np.int32)
        for size, (table, _) in edges.items():
            own = length == size
            ids[own] = table[start[own], word[own]]
        if (ids == -2).any():
            times = np.where(ids == -2, length, 1)
            source = np.repeat(np.arange(len(ids)), times)
            inner = np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times)
            word = word[source]
            byte = np.array(self.vocabulary.byte_ids, np.int32)[data[start[source] + inner, word]]
            ids = np.where(ids[source] == -2, byte, ids[source])
        count = np.bincount(word, minlength=n)
        self.first = np.concatenate([self.first, len(self.flat) + np.cumsum(count) - count])
        self.flat, self.count = np.concatenate([self.flat, ids]), np.concatenate([self.count, count])
        self.score, self.loss = np.concatenate([self.score, best]), np.concatenate([self.loss, best - second])

    def encode(self, texts: list[bytes | None], n_best: int) -> list[tuple]:
        """Each text's best piece ids, their score, and the next-best segmentations.

        Each of those is ``(score, edits)``; an edit ``(at, size, pieces)``
        replaces ``size`` pieces of the best segmentation from ``at`` on.
        """
        joined = b"".join(b"\0 " + t if t else b"\0" for t in texts) + b"\0"
        data = np.frombuffer(joined, np.uint8)
        sizes = np.fromiter((len(t) + 2 if t else 1 for t in texts), np.int64, len(texts))
        text_ends = np.cumsum(sizes)
        cut = ~self.inner[data[:-1], data[1:]]
        cut[text_ends - 1] = cut[text_ends - sizes] = True  # the zero bytes between texts stand alone
        ends = np.flatnonzero(cut) + 1
        starts = np.concatenate([[0], ends[:-1]])
        separators = np.searchsorted(starts, text_ends - sizes)
        number = self._numbers(data, starts, ends)
        bounds = zip((separators + 1).tolist(), np.append(separators[1:], len(starts)).tolist(), strict=True)
        return [(None, None, None) if t is None else self._encode(joined, starts[a:b], ends[a:b], number[a:b], n_best) for t, (a, b) in zip(texts, bounds, strict=True)]

    def _encode(self, data: bytes, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, n_best: int) -> tuple[np.ndarray, float, list]:
        if not len(at):
            return np.empty(0, np.int32), 0.0, []
        count = self.count[at]
        stops = np.cumsum(count)
        ids = self.flat[np.repeat(self.first[at] - stops + count, count) + np.arange(stops[-1])]
        total = float(self.score[at].sum())
        others = min(n_best - 1, len(at))
        if others < 1:
            return ids, total, []
        loss = self.loss[at]
        close = np.sort(np.argpartition(loss, others - 1)[:others])
        found = self._n_best([data[starts[i] : ends[i]] for i in close.tolist()], n_best)
        base = float(self.score[at[close]].sum())
        ranked = []
        for score, parts in found[1:]:
            edits = []
            for i, part in zip(close.tolist(), parts, strict=True):
                own = ids[stops[i] - count[i] : stops[i]]
                if part != own.tolist():
                    edits.append((int(stops[i] - count[i]), int(count[i]), part))
            ranked.append((total - base + score, edits))
        return ids, total, ranked

    def _lattice(self, word: bytes) -> tuple[list[float], list[list[tuple[int, float]]]]:
        """Forward scores of a word's places, and the edges that end at each."""
        if word not in self.lattices:
            v, forward, into = self.vocabulary, [0.0], [[]]
            for end in range(1, len(word) + 1):
                edges = []
                for length in self.lengths:
                    if length > end:
                        break
                    piece = word[end - length : end]
                    if piece in self.by_bytes:
                        edges.append((end - length, float(v.scores[self.by_bytes[piece]])))
                    elif length <= 4 and _one_character(piece):
                        edges.append((end - length, v.unknown_score))
                into.append(edges)
                forward.append(max((forward[a] + s for a, s in edges), default=4 * NONE))
            self.lattices[word] = forward, into
        return self.lattices[word]

    def _spell(self, piece: bytes) -> list[int]:
        return [self.by_bytes[piece]] if piece in self.by_bytes else [self.vocabulary.byte_ids[b] for b in piece]

    def _n_best(self, words: list[bytes], n: int) -> list[tuple[float, list[list[int]]]]:
        """The ``n`` best joint segmentations of words that follow one another."""
        lattices = [self._lattice(w) for w in words]
        before = np.cumsum([0.0] + [f[-1] for f, _ in lattices]).tolist()
        last = len(words) - 1
        # An entry: estimate, tie-break, score so far, word, place in it, path back to the end.
        heap, ticket, out = [(-before[-1], 0, 0.0, last, len(words[last]), None)], 0, []
        while heap and len(out) < n:
            _, _, done, k, place, path = heapq.heappop(heap)
            if place == 0 and k == 0:
                parts: list[list[int]] = [[] for _ in words]
                while path:
                    (i, a, b), path = path
                    parts[i] += self._spell(words[i][a:b])
                out.append((done, parts))
                continue
            if place == 0:
                k, place = k - 1, len(words[k - 1])
            forward, into = lattices[k]
            for start, score in into[place]:
                if forward[start] > NONE:
                    ticket += 1
                    heapq.heappush(heap, (-(before[k] + forward[start] + score + done), ticket, done + score, k, start, ((k, start, place), path)))
        return out


def _one_character(piece: bytes) -> bool:
    first = piece[0]
    size = 1 if first < 0x80 else 0 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
    return size == len(piece)


ENCODED = (
    "pieces array<int>, score double, "
    "next_best array<struct<score: double, edits: array<struct<at: int, size: int, pieces: array<int>>>>>"
)


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole texts as piece ids, with the next-best segmentations as edits.

    Returns per row: the id, ``pieces``, ``score`` and ``next_best`` (at most
    ``n_best - 1`` entries, best first; fewer if the text has no more ways). A
    null text gives nulls, an empty one no pieces. Rows that repeat an id are
    encoded one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(vocabulary)
        nested = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(pa.struct({"at": pa.int32(), "size": pa.int32(), "pieces": pa.list_(pa.int32())}))}))
        for batch in small_batches(batches, text_col):
            rows = lattice.encode(utf8_column(batch, text_col), n_best)
            nexts = [r and [{"score": s, "edits": [{"at": a, "size": n, "pieces": p} for a, n, p in edits]} for s, edits in r] for _, _, r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([p for p, _, _ in rows], pa.list_(pa.int32())),
                 pa.array([s for _, s, _ in rows], pa.float64()), pa.array(nexts, nested)],
                [id_col, "pieces", "score", "next_best"])

    columns = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return columns.mapInArrow(run, f"`{id_col}` bigint, {ENCODED}")


def decode(encoded: DataFrame, vocabulary: Vocabulary, name: str = "text") -> DataFrame:
    """``encoded`` with the text that its ``pieces`` spell, null for null."""
    pieces = vocabulary.pieces

    @F.pandas_udf("string")
    def text(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in column:
            yield batch.map(lambda ids: None if ids is None else b"".join(map(pieces.__getitem__, ids.tolist())).decode()[1:])

    return encoded.withColumn(name, text("pieces"))
