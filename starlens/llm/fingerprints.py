"""Document fingerprints: invertible Bloom lookup sketches of hashed paragraphs.

A sketch adds each paragraph digest to a few cells. Cells of two versions
subtract, what they share cancels, and peeling single entries off recovers the
digests that differ. When more differ than the cells can hold, peeling stalls
and the pair is tried again with a larger sketch.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the stored fingerprint; three of them hold each digest.
CELLS = 12
HASHES = 3
_STORED = [("count", "<i2"), ("key", "<u8"), ("check", "<u4")]
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def paragraph_digests(text: Column) -> Column:
    """64-bit digests of a text's paragraphs: its lines and, in a line, its sentences; none for null."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) "), lambda p: p != "")
    return F.transform(parts, lambda p: F.xxhash64(p))


def _mixed(keys: np.ndarray, odd: np.uint64) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * odd
    return keys ^ (keys >> np.uint64(29))


def _numbered(lists) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all lists and the list each is in; repeats in a list become digests of their own."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    keys = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), sizes)
    order = np.lexsort([keys, owner])
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(keys))
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(repeat > 0, _mixed(keys + repeat.astype(np.uint64), _ODD[3]), keys), owner


class Sketches:
    """One sketch of ``cells`` cells for each of ``n`` owners: counts, and sums (by exclusive or) of keys and checks."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, np.int64)
        self.key, self.check = np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)

    def checks(self, keys: np.ndarray) -> np.ndarray:
        """What tells a single digest in a cell from a mixture: 32 bits, as many as are stored."""
        return _mixed(keys, _ODD[0] ^ np.uint64(self.cells)) >> np.uint64(32)

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> None:
        check, part = self.checks(keys), self.cells // HASHES
        for i in range(HASHES):
            place = _mixed(keys + np.uint64(self.cells), _ODD[i]) % np.uint64(part)
            cell = owner * self.cells + i * part + place.astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.key, cell, keys)
            np.bitwise_xor.at(self.check, cell, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(keys, owners, signs) taken off, and for each owner whether nothing is left."""
        found = []
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            at = at[self.check[at] == self.checks(self.key[at])]
            if not at.size:
                break
            owner = at // self.cells
            _, first = np.unique(np.stack([owner.astype(np.uint64), self.key[at]]), axis=1, return_index=True)
            keys, owner, sign = self.key[at[first]], owner[first], self.count[at[first]]
            self.add(keys, owner, -sign)
            found.append((keys, owner, sign))
        empty = ~(self.count.astype(bool) | self.key.astype(bool)).reshape(self.n, self.cells).any(axis=1)
        taken = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.uint64), *[np.zeros(0, int)] * 2]
        return (*taken, empty)

    def texts(self) -> list[str]:
        """Each sketch as text."""
        cells = np.zeros((self.n, self.cells), _STORED)
        for name in ("count", "key", "check"):
            cells[name] = getattr(self, name).reshape(self.n, self.cells).astype(cells.dtype[name])
        return [base64.b64encode(c.tobytes()).decode() for c in cells]


def stored_differences(old, new) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """For each pair of fingerprints, the digests only in the old text and only in the new one.

    None where the texts differ in more paragraphs than their fingerprints can tell, about two
    thirds of ``CELLS``: compare such texts by ``differences``, which takes larger sketches.
    """
    sketches = Sketches(len(old), CELLS)
    for texts, sign in ((old, 1), (new, -1)):
        cells = np.frombuffer(b"".join(map(base64.b64decode, texts)), _STORED)
        sketches.count += sign * cells["count"].astype(np.int64)
        sketches.key ^= cells["key"]
        sketches.check ^= cells["check"].astype(np.uint64)
    keys, owner, sign, whole = sketches.peel()
    return [(keys[(owner == i) & (sign > 0)], keys[(owner == i) & (sign < 0)]) if whole[i] else None for i in range(len(old))]


def fingerprint(lists) -> list[str]:
    """Fingerprints of lists of digests; ``stored_differences`` compares them without the texts."""
    sketches = Sketches(len(lists), CELLS)
    sketches.add(*_numbered(lists), 1)
    return sketches.texts()


def differences(old, new) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of digest lists, the digests only in the old one and only in the new one."""
    out: list = [None] * len(old)
    sides, todo, cells = (_numbered(old), _numbered(new)), np.arange(len(old)), CELLS
    while todo.size:
        place = np.full(len(old), -1)
        place[todo] = np.arange(len(todo))
        sketches = Sketches(len(todo), cells)
        for (keys, owner), sign in zip(sides, (1, -1)):
            here = place[owner] >= 0
            sketches.add(keys[here], place[owner[here]], sign)
        keys, owner, sign, whole = sketches.peel()
        order = np.argsort(owner, kind="stable")
        keys, sign = keys[order], sign[order]
        ends = np.searchsorted(owner[order], np.arange(len(todo) + 1))
        for i in np.flatnonzero(whole):
            k, s = keys[ends[i]:ends[i + 1]], sign[ends[i]:ends[i + 1]]
            out[todo[i]] = (k[s > 0], k[s < 0])
        todo, cells = todo[~whole], cells * 4
    return out


def likeness(old, new) -> np.ndarray:
    """For each pair of digest lists, the share of digests that both have; 1 for two empty ones."""
    changed = np.array([len(a) + len(b) for a, b in differences(old, new)], float)
    total = np.array([len(a) + len(b) for a, b in zip(old, new)], float)
    return np.where(total + changed > 0, (total - changed) / np.maximum(total + changed, 1), 1.0)


def changed_paragraphs(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Add ``removed`` and ``added``: digests of paragraphs that only the ``old`` or only the ``new`` text has.

    A paragraph's second and later copies in a text have digests of their own.
    Input columns of the same names are replaced.
    """
    def run(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        found = differences(a, b)
        return pd.DataFrame({n: [np.sort(x[i]).view(np.int64) for x in found] for i, n in enumerate(("removed", "added"))})

    changed = F.pandas_udf(run, "removed array<long>, added array<long>")
    kept = F.struct(*[F.col(f"`{c}`") for c in pairs.columns if c not in ("removed", "added")]).alias("row")
    return pairs.select(kept, changed(paragraph_digests(F.col(old)), paragraph_digests(F.col(new))).alias("changed")).select(
        "row.*", "changed.*")


def _range_of(value: Column, cuts: list[int], block: int = 64) -> Column:
    """How many of the ascending ``cuts`` are smaller than ``value``, in two steps: whole blocks of cuts, then one block."""
    if not cuts:
        return F.lit(0)
    blocks = [cuts[i:i + block] for i in range(0, len(cuts), block)]

    def smaller(values: Column) -> Column:
        return F.size(F.filter(values, lambda c: c < value))

    whole = smaller(F.lit([b[-1] for b in blocks]))
    rest = F.get(F.lit(blocks), whole)
    return whole * block + F.when(rest.isNull(), 0).otherwise(smaller(rest))


def with_next_text(documents: DataFrame, parts: int) -> DataFrame:
    """(doc_id, text, next_text): each document with the one that follows by descending doc_id; the first follows the last.

    Ranges of ids are handled apart, each with a copy of the following
    range's first document, so texts move once. A document alone follows
    itself. Rows that share a doc_id follow each other in a fixed order. Rows without one come last,
    all in one task: give them ids first where they may be many.
    """
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, max(1000, 10 * parts))).first()[0]
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "span", F.when(F.col("doc_id").isNull(), -1).otherwise(_range_of(F.col("doc_id"), sorted(set(cuts or [])))))
    # one row for each range of ids
    firsts = sorted(((r["span"], r["first"]) for r in own.groupBy("span").agg(F.max("doc_id").alias("first")).collect()), reverse=True)
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guests = F.broadcast(documents.sparkSession.createDataFrame(before, "first long, guest int"))
    places = F.filter(F.array(F.struct("span", F.lit(0).alias("copy")), F.struct(F.col("guest").alias("span"), F.lit(1).alias("copy"))),
                      lambda p: p["span"].isNotNull())
    following = Window.partitionBy("place.span").orderBy("place.copy", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return (own.join(guests, F.col("doc_id").eqNullSafe(F.col("first")), "left")
            .select("doc_id", "text", F.explode(places).alias("place"))
            .withColumn("next_text", F.lead("text").over(following)).where("place.copy = 0")
            .select("doc_id", "text", "next_text"))
