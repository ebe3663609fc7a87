"""Sampled segmentations into the pieces of a SentencePiece model, and their lossless decoding.

All ways to cut a word into pieces form a lattice. Forward filtering sums the
weight of the ways up to each place; backward sampling then draws one way from
the word's end to its start. Draws come from a hash of the row's key and the
place in the text, so a row gets the same segmentation on any cluster.

Words of a block of texts are worked on together, each distinct one once.
Characters without a piece become bytes, the text's own U+2581 included, so that
every text comes back exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁".encode()
#: Text worked on together, in characters; a longer text makes a block of its own.
BLOCK_CHARS = 3_000_000


class PieceTable:
    """A model's pieces: their bytes, a trie over them and each one's log weight.

    Byte-pair models rank their pieces instead of giving probabilities. By
    Zipf's law a piece of rank r weighs 1 / (r + 2), to the power ``sharpness``.
    """

    def __init__(self, path: str, sharpness: float):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        self.plain: list[bytes] = []
        steps: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for i in ids:
            piece = model.id_to_piece(i).encode()
            if model.is_byte(i):
                piece = bytes([int(piece[3:5], 16)])
                self.byte_ids[piece[0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                piece = b""
            elif SPACE not in piece[1:]:  # spaces are cut one by one
                node = 0
                for byte in piece:
                    node = steps.setdefault((node, byte), len(steps) + 1)
                ends[node] = i
            self.plain.append(piece.replace(SPACE, b" ") if len(piece) > 1 else piece)
        self.next = np.zeros((len(steps) + 1, 256), np.int32)  # 0: no piece goes on like this
        for (node, byte), to in steps.items():
            self.next[node, byte] = to
        self.piece_at = np.full(len(steps) + 1, -1, np.int32)
        self.piece_at[list(ends)] = list(ends.values())
        rank = np.array([min(-model.get_score(i), 1e9) for i in ids])
        rank[self.byte_ids] = len(ids)
        self.log_weight = -sharpness * np.log(rank + 2)


@functools.lru_cache(maxsize=2)
def piece_table(path: str, sharpness: float) -> PieceTable:
    return PieceTable(path, sharpness)


class Lattice:
    """The lattices of many words side by side; a node is a place between two bytes."""

    def __init__(self, words: Sequence[bytes], table: PieceTable):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + len(SPACE)
        text = np.frombuffer(b"\0".join([SPACE + w for w in words]) + b"\0", np.uint8)
        self.first = np.cumsum(sizes + 1) - sizes - 1  # a word's first node; its last is at the zero byte after it
        self.last = self.first + sizes
        start, end, piece = self._edges(text, table)
        place = end - np.repeat(self.first, sizes + 1)[end]
        order = np.lexsort([end, place])
        start, end, piece, place = start[order], end[order], piece[order], place[order]
        # forward: log of the summed weight of all ways to each node, for all words at one place at once
        ways = np.full(len(text), -np.inf)
        ways[self.first] = 0.0
        weight = table.log_weight[piece]
        bounds = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        for lo, hi in zip(bounds, bounds[1:]):
            way, to = ways[start[lo:hi]] + weight[lo:hi], end[lo:hi]
            group = np.flatnonzero(np.diff(to, prepend=-1))
            most = np.maximum.reduceat(way, group)
            most[most == -np.inf] = 0.0
            share = np.add.reduceat(np.exp(way - np.repeat(most, np.diff(group, append=hi - lo))), group)
            with np.errstate(divide="ignore"):
                ways[to[group]] = most + np.log(share)
        # backward: the chance of each edge among those that end where it does
        used = ways[start] > -np.inf
        start, end, piece, weight = start[used], end[used], piece[used], weight[used]
        order = np.argsort(end, kind="stable")
        self.start, self.piece, end = start[order], piece[order], end[order]
        self.total = np.cumsum(np.exp(ways[self.start] + weight[order] - ways[end]))
        nodes = np.arange(len(text) + 1)
        self.edges_from = np.searchsorted(end, nodes)
        self.before = np.concatenate([[0.0], self.total])[self.edges_from]

    def _edges(self, text: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = text & 0xC0 != 0x80  # first bytes of characters
        inside[self.last] = False
        heads = np.flatnonzero(inside)
        is_first = np.zeros(len(text), bool)
        is_first[self.first] = True
        mark = np.zeros(len(text), bool)
        mark[:-2] = (text[:-2] == SPACE[0]) & (text[1:-1] == SPACE[1]) & (text[2:] == SPACE[2]) & ~is_first[:-2]
        size = np.where(text[heads] < 0x80, 1, np.where(text[heads] < 0xE0, 2, np.where(text[heads] < 0xF0, 3, 4)))
        start, node, far, found = heads[~mark[heads]], None, 0, []
        node = np.zeros(len(start), np.int32)
        while start.size:
            node = table.next[node, text[start + far]]
            alive = node > 0
            start, node, far = start[alive], node[alive], far + 1
            piece = table.piece_at[node]
            hit = piece >= 0
            found.append((start[hit], np.full(hit.sum(), far), piece[hit]))
        start, length, piece = (np.concatenate(x) for x in zip(*found))
        wide = np.zeros(len(text), np.int64)
        wide[heads] = size
        alone = np.zeros(len(text), bool)  # characters that are a piece by themselves
        alone[start[length == wide[start]]] = True
        lacking, size = heads[~alone[heads]], size[~alone[heads]]
        single = np.repeat(lacking, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return (np.concatenate([start, single]), np.concatenate([start + length, single + 1]),
                np.concatenate([piece, table.byte_ids[text[single]]]))

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One segmentation for each entry of ``words``: all piece ids in order, and how many each entry has."""
        at, who, drawn = self.last[words], np.arange(len(words)), []
        count = np.zeros(len(words), np.int64)
        while who.size:
            place = (at - self.first[words[who]]).astype(np.uint64)
            chance = uniform(seeds[who] + place * np.uint64(0x9E3779B97F4A7C15))
            edge = np.searchsorted(self.total, self.before[at] + chance, side="right")
            edge = np.clip(edge, self.edges_from[at], self.edges_from[at + 1] - 1)
            drawn.append((who, self.piece[edge]))
            count[who] += 1
            at = self.start[edge]
            more = at > self.first[words[who]]
            at, who = at[more], who[more]
        ends, out = np.cumsum(count), np.empty(count.sum(), np.int32)
        for i, (who, piece) in enumerate(drawn):
            out[ends[who] - 1 - i] = piece
        return out, count


def uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 that hash the keys."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((keys ^ (keys >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def sample_block(texts: Sequence[str], keys: np.ndarray, table: PieceTable) -> list[np.ndarray]:
    """A sampled segmentation of each text; an empty text has no pieces."""
    known: dict[str, int] = {}
    words = [t.split(" ") if t else [] for t in texts]
    numbers = np.fromiter((known.setdefault(w, len(known)) for ws in words for w in ws), np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if not known:
        return [np.zeros(0, np.int32) for _ in texts]
    position = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seeds = np.repeat(keys.astype(np.uint64), sizes) + position.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ids, count = Lattice([w.encode() for w in known], table).draw(numbers, seeds)
    ends = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(sizes)])]
    return [ids[lo:hi] for lo, hi in zip(ends, ends[1:])]


def decode(ids: Sequence[int], table: PieceTable) -> str:
    """The text that was segmented."""
    return b"".join(map(table.plain.__getitem__, ids))[1:].decode()


def sample_pieces(documents: DataFrame, model: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """(doc_id, pieces, lossless): a sampled segmentation of each text, and whether it decodes to the text.

    Null and empty texts have no pieces. The row's key is its doc_id; rows that
    share one, or have none, draw from the same numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model, sharpness)
        for batch in batches:
            texts, keys = [t or "" for t in batch.column(1).to_pylist()], batch.column(2).to_numpy().view(np.uint64)
            block = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            bounds = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
            for lo, hi in zip(bounds, bounds[1:]):
                pieces = sample_block(texts[lo:hi], keys[lo:hi], table)
                same = [decode(p.tolist(), table) == t for p, t in zip(pieces, texts[lo:hi])]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, pieces)]).astype(np.int32),
                                                 pa.array(np.concatenate(pieces)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], lists, pa.array(same)],
                                                 ["doc_id", "pieces", "lossless"])

    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.lit(seed), "doc_id"))
    return keyed.mapInArrow(run, "doc_id long, pieces array<int>, lossless boolean")
