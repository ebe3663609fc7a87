"""Hashed text features and the per-coordinate learner that both classifiers share."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the hashed feature space: 2 to this power.
SLOT_BITS = 20
_PUNCTUATION = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _slots(codes: np.ndarray) -> np.ndarray:
    codes = codes ^ (codes >> np.uint64(29))
    return ((codes * _MIX[0]) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def ngram_slots(text: str | None) -> np.ndarray:
    """Slots of a text's words, word pairs and pairs that skip one word, repeats included.

    Each word also counts by its first four bytes, so that inflected forms share a weight.
    """
    words = (text or "").lower().encode().translate(_PUNCTUATION).split()
    w = np.fromiter(map(crc32, words), np.uint64, len(words))
    stems = np.fromiter(map(crc32, [x[:4] for x in words]), np.uint64, len(words))
    return _slots(np.concatenate([w * _MIX[1], stems * _MIX[0], w[:-1] * _MIX[2] + w[1:], w[:-2] * _MIX[3] + w[2:]]))


_LETTERS = re.compile(r"[^\W\d_]+")
_CACHED_SHAPES = 200_000


class _Shapes(dict):
    """Word -> code of its shape: letters as one a (lower), A (upper) or Aa, digits as 0, marks kept."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_SHAPES:
            self.clear()
        shape = _LETTERS.sub(lambda m: "a" if m[0].islower() else "A" if m[0].isupper() else "Aa", word)
        code = self[word] = crc32(re.sub(r"\d+", "0", shape)[:40].encode())
        return code


_shapes = _Shapes()


def form_slots(text: str | None) -> np.ndarray:
    """Slots of a text's words, their shapes, shape pairs, and runs of one word repeated three or more times."""
    words = (text or "").split()
    s = np.fromiter(map(_shapes.__getitem__, words), np.uint64, len(words))
    w = np.fromiter(map(crc32, (text or "").lower().encode().translate(_PUNCTUATION).split()), np.uint64)
    raw = np.fromiter(map(hash, words), np.int64, len(words))
    runs = np.flatnonzero((raw[2:] == raw[1:-1]) & (raw[1:-1] == raw[:-2]))[:1].astype(np.uint64) * np.uint64(0)
    return _slots(np.concatenate([w * _MIX[1], s * _MIX[2], s[:-1] * _MIX[3] + s[1:], runs + _MIX[2]]))


class Ftrl:
    """FTRL-proximal weights: each coordinate has its own rate, and L1 keeps most at zero."""

    def __init__(self, rate: float, l1: float, l2: float, beta: float = 1.0):
        self.rate, self.l1, self.l2, self.beta = rate, l1, l2, beta
        self.z, self.n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        kept = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, kept / ((self.beta + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def update(self, slots: np.ndarray, weights: np.ndarray, gradient: float) -> None:
        n = self.n[slots]
        more = n + gradient * gradient
        self.z[slots] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.rate * weights
        self.n[slots] = more


def sums_of_weights(texts, slots_of, weights: np.ndarray) -> np.ndarray:
    """For each text, the sum of the weights of its distinct slots."""
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        slots = slots_of(text)
        hit = slots[weights[slots] != 0]
        if hit.size:
            out[i] = weights[np.unique(hit)].sum()
    return out


def passes(rows: list[tuple[np.ndarray, int]], epochs: int, seed: int = 7) -> Iterator[tuple[np.ndarray, int]]:
    """The rows again and again, each time in another fixed order."""
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            yield rows[i]


def labelled_slots(documents: DataFrame, labels: DataFrame, label: str, slots_of, max_rows: int) -> DataFrame:
    """(doc_id, label, slots) of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Only the sample's ids, whose number is bounded, are broadcast; texts are
    hashed where they lie. Rows without an id, label or text teach nothing.
    """
    chosen = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    distinct_slots = F.pandas_udf(lambda s: s.map(lambda t: np.unique(slots_of(t)).tobytes()), "binary")
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", distinct_slots("text").alias("slots"))


def train_in_one_task(sample: DataFrame, train, schema: str) -> list:
    """Run ``train(rows)`` on a bounded sample of (slots, label) rows in one task; its small result is returned."""
    def run(batches):
        frames = [b for b in batches if len(b)]
        rows = [(np.frombuffer(s, np.int32), int(y)) for b in frames for s, y in zip(b["slots"], b["label"])]
        yield train(rows)

    return sample.repartition(1).sortWithinPartitions("doc_id", "label").mapInPandas(run, schema).collect()
