"""Near-duplicates and components against brute force, on texts made up for the test."""

import random

import numpy as np
import xxhash

from starlens.llm.components import _hang, connected_components
from starlens.llm.near_duplicates import close_links, link_fingerprints, near_duplicates, one_of_each, simhash


def _roots(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_match_brute_force(spark, docs):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(120)) for _ in range(12)]
    texts = []
    for t in base:
        texts += [t, t, t.upper(), t + " zz", t.replace(" ", "  ", 3)]
    texts += ["", None, "one", "ONE", "two words"]
    prints = [simhash(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    got = {r.doc_id: r for r in near_duplicates(docs(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == _roots(len(texts), pairs)
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints


def test_large_group_is_linked_chunk_by_chunk(spark):
    # fingerprints that count up in the low bits: neighbours are close, the ends are not
    rows = [(i, i) for i in range(600)]
    links = link_fingerprints(spark.createDataFrame(rows, "print long, id long"), 3, 6, chunk_rows=50)
    found = {r.vertex: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(600)}
    assert len(close_links(np.arange(600, dtype=np.uint64), np.arange(600), 3)) == 599


def test_components_of_a_chain_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 51), (52, 51), (50, 52), (60, 60)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 51: 50, 52: 50}


def test_no_other_text_goes_with_a_copy(docs):
    rows = docs(["b c d e", "b c d e", "quite another text here", "b c d e"], [1, 3, 3, None])
    assert sorted((r.doc_id, r.text) for r in one_of_each(rows).collect()) == [(1, "b c d e"), (3, "quite another text here")]


def test_rows_without_an_id_link_others(docs):
    rng = random.Random(7)
    words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(400)]
    near = next(t for t in (" ".join(words[:i] + ["zz"] + words[i + 1:]) for i in range(400))
                if 0 < (simhash(t) ^ simhash(" ".join(words))).bit_count() <= 3)
    got = near_duplicates(docs([" ".join(words), near, near], [4, None, None])).collect()
    assert len(got) == 3 and {r.component_id for r in got} == {4}


def test_fingerprint_by_its_definition():
    text = "Ab  c\td\x0b\u00a0e É f"
    shingles = ["ab c d", "c d \u00a0e", "d \u00a0e É", "\u00a0e É f"]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    assert simhash(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash("One two") == xxhash.xxh64(b"one two", seed=42).intdigest() and simhash(" \n") == simhash(None) == 0


def test_one_of_each_group_stays(docs):
    same = docs(["a b c d", "a b c d", "q r s t", "q r s t", None, "x y z", "x y z"], [1, 2, 3, 3, 4, None, None])
    left = one_of_each(same)
    assert left.columns == same.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == [
        (1, "a b c d"), (3, "q r s t"), (4, None), (None, "x y z")]
    assert one_of_each(same.limit(0)).count() == 0


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    prints = spark.createDataFrame([(i, i) for i in range(50)], "print long, id long")
    edges = spark.createDataFrame([(i + 1, i) for i in range(50)], "a long, b long")
    texts = spark.createDataFrame([(i, f"made-up text {i}") for i in range(9)], "doc_id long, text string")
    for found in (link_fingerprints(prints, 3, 6), _hang(edges, True), _hang(edges, False), near_duplicates(texts)):
        found.collect()  # joins are settled while a query runs
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
