"""Web archives, Merkle proofs and vector codes against plain Python, on rows made up for the test."""

import base64
import gzip
import hashlib
import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlens.llm import web_archives
from starlens.llm.manifest import fold, merkle_proofs, proof_digest, row_digest
from starlens.llm.vector_codes import encode_vectors, nearest_by_balls, nearest_of_all
from starlens.llm.web_archives import assign_records, read_chunks, write_archives

PAGES = "page_id long, url string, html string, record_type string"


def test_archives_give_back_every_payload_in_chunks(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "CHUNK_BYTES", 1000)
    long = "".join(random.Random(1).choices("añ漢<p>\r\n", k=9000))
    rows = [(1, "http://a/", long, "x"), (2, "http://a/ b\r\nX: y", long, "x"), (3, None, "", None), (4, "http://b/", None, None),
            (5, "http://c/", "\r\n\r\nWARC/1.1\r\n", None), (None, None, long, None), (None, "http://d/", "alone", None), (5, "http://c/", "other", None)]
    pages = spark.createDataFrame(rows, PAGES)
    archives = write_archives(assign_records(pages), f"{scratch}/warc")
    assert sum(r.records for r in archives.collect()) == len(rows)
    found = read_chunks(archives, chunk_bytes=700).collect()  # a record's chunks follow each other
    payloads = [b""]
    for r in found:
        assert len(r.data) <= 700
        payloads[-1] += r.data
        if r["last"]:
            payloads.append(b"")
    assert set(payloads) == {(html or "").encode() for _, _, html, _ in rows}
    last = [r for r in found if r["last"]]
    assert len(last) == len(rows) and all(r.intact for r in last)
    digests = {base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for _, _, html, _ in rows}
    assert {r.payload_digest for r in last} == digests
    assert {(r.page_id, r.refers_to) for r in last if r.record_type == "revisit"} == {(1, 2), (None, 2), (3, 4)}
    assert all(r.payload_bytes == len(long.encode()) for r in last if r.page_id in (1, 2))
    assert write_archives(assign_records(pages.limit(0)), f"{scratch}/none").count() == 0
    assert assign_records(pages, min_bytes=1).where("refers_to = 4").count() == 0


def test_a_chunk_carries_the_digest_so_far(spark, scratch):
    text = "abcdefghij" * 50
    archives = write_archives(assign_records(spark.createDataFrame([(7, "http://a/", text, None)], PAGES)), f"{scratch}/warc")
    path = archives.first()["archive"].removeprefix("file:")
    with gzip.open(path) as stream:
        chunks = list(web_archives.read_archive(stream, chunk_bytes=120))
    assert [c[3] for c in chunks] == [0, 1, 2, 3, 4] and b"".join(c[5] for c in chunks) == text.encode()
    for end, c in zip((120, 240, 360, 480, 500), chunks):
        assert c[6] == end and c[7] == base64.b32encode(hashlib.sha1(text[:end].encode()).digest()).decode()


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    """The root of a list of digests, and each one's siblings level by level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, path in enumerate(paths):
            run = level[at[i] // 16 * 16:][:16]
            path.append((run[:at[i] % 16], run[at[i] % 16 + 1:]))
            at[i] //= 16
        level = [_digest(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], paths


def test_proofs_match_a_tree_in_plain_python(spark):
    sizes = {None: 1, "": 16, "b": 17, "a": 4200, "é": 256, "z": 257}
    rows = [(i * 10 + len(source or "") % 10, source, None if i % 7 == 0 else f"text {i}") for source, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "id long, source string, text string").repartition(7)
    proofs = merkle_proofs(frame.withColumn("h", row_digest([F.col("id"), F.col("text")])), "source", "id", "h", ["source"])
    got = {(r.source, r.id): r for r in proofs.select("*", proof_digest(F.col("path")).alias("proof"),
                                                      fold(F.col("leaf"), F.col("path")).alias("folded")).collect()}
    assert len(got) == len(rows)
    trees = {s: _climb([_digest(f"{len(str(i))}:{i}", "-" if t is None else f"{len(t)}:{t}") for i, o, t in rows if o == s]) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, over = _climb([trees[s][0] for s in order])
    for source, above in zip(order, over):
        for (i, _, _), path in zip([r for r in rows if r[1] == source], trees[source][1]):
            r = got[source, i]
            assert (r.subroot, r.root, r.folded) == (trees[source][0], root, root)
            assert r.proof == _digest(*[x for left, right in path + above for x in left + right])
    assert merkle_proofs(frame.limit(0).withColumn("h", F.lit("")), "source", "id", "h").count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-6, 6)] * 2), min_size=1, max_size=60), st.integers(1, 9), st.randoms())
def test_balls_find_what_comparing_with_all_entries_finds(points, entries, rng):
    parts = np.array(points, np.int64)
    moved = np.array([[rng.randint(-6, 6) for _ in range(2)] for _ in range(entries)], np.int64)
    own = np.array([rng.randrange(entries) for _ in points])
    assert nearest_by_balls(parts, moved, own).tolist() == nearest_of_all(parts, moved).tolist()


def test_codes_match_plain_k_means(spark):
    rng = random.Random(3)
    vectors = [[round(rng.gauss(0, 1), 3) for _ in range(6)] for _ in range(90)]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(90, None, "x"), (91, [math.nan] * 6, "x"), (92, [1.0], "x"), (93, [], "x"),
            (94, [None] * 6, "x"), (95, [math.inf] * 6, "x"), (None, vectors[0], "x"), (5, vectors[5], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>, code string")
    coded, books = encode_vectors(frame, parts=3, entries=8)
    kept = np.floor(np.array([*vectors, vectors[0], vectors[5]]) * 256).astype(int)
    start = [0, 1, 2, 3, 4, 5, 5, 6]  # id 5 is there twice
    codes, errors = [], 0
    for p in range(3):
        part = kept[:, 2 * p:2 * p + 2]
        book = part[start].copy()
        for step in range(3):
            far = ((part[:, None] - book) ** 2).sum(axis=2)
            near = far.argmin(axis=1)
            if step < 2:
                for e in np.unique(near):
                    book[e] = part[near == e].sum(axis=0) // (near == e).sum()
        assert books[p].tolist() == book.tolist()
        codes.append(near)
        errors = errors + far.min(axis=1)
    want = sorted(zip([*range(90), None, 5], ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors.tolist()), key=str)
    assert coded.columns == ["vec_id", "code", "error"]
    assert sorted(map(tuple, coded.collect()), key=str) == want
    assert encode_vectors(frame.limit(0))[0].count() == 0
