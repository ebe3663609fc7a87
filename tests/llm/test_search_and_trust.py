"""Vector search, URL trust and paragraph sketches against brute force, on rows made up for the test."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starlens.llm.fingerprints import changed_paragraphs, fingerprint, likeness, with_next_text
from starlens.llm.joins import join_spread
from starlens.llm.url_trust import host_edges, judge_pages, spread, url_host, url_path
from starlens.llm.vector_search import nearest_neighbours


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16))
    x[:600] = x[0]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0]), (9004, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10, parts=8).collect()
    found = Counter()
    for q in range(0, 3000, 50):
        scores = x @ x[q]
        scores[q] = -np.inf
        want = np.lexsort([np.arange(3000), -np.round(scores, 9)])[:10].tolist()
        mine = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        found["n"] += 10
        found["hit"] += len(set(want) & set(mine))
        assert len(mine) == 10
        if q < 600 and scores.max() <= x[0] @ x[0] + 1e-9:
            assert mine == want  # ties go to the smaller id
    assert found["hit"] >= 0.9 * found["n"]


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, vector array<double>")
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(table, table.where("vec_id = 1"), k=20).collect()]
    assert got == [(1, 1, 3), (1, 2, 2)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.ORG/en/2?x#y", "x", None, "ftp://h?p/q", "https://b.example.org/en/17", "//no"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    parts = pages.select(url_host(F.col("url")), url_path(F.col("url"))).collect()
    assert [tuple(r) for r in parts] == [("a.example.org", "/en/2"), ("", ""), ("", ""), ("h", ""),
                                         ("b.example.org", "/en/17"), ("", "")]
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block")]
    got = {r.page_id: (r.rule, r.verdict) for r in judge_pages(pages, rules).collect()}
    assert got == {0: ("org/", "allow"), 4: ("example.org/en/1", "block"), **{i: (None, "allow") for i in (1, 2, 3, 5)}}
    assert judge_pages(pages.limit(0), rules).count() == 0


def test_distrust_reaches_those_who_link_to_blocked_hosts(spark):
    links = {"good.a": ["friend.b"], "friend.b": [], "farm.c": ["bad.d", "bad.d"], "bad.d": []}
    rows = [(i, f"http://{h}/p", "".join(f'<a href="https://{t}/x">' for t in to)) for i, (h, to) in enumerate(links.items())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.host: r.verdict for r in judge_pages(pages, [("good.a", "/", "allow"), ("bad.d", "/", "block")]).collect()}
    assert got == {"good.a": "allow", "friend.b": "allow", "farm.c": "block", "bad.d": "block"}


def test_no_task_gets_all_pages_of_a_large_host(spark):
    pages = spark.range(4000).selectExpr("id page_id", "if(id % 2 = 0, 'http://big.net/', 'http://h' || id || '.net/') url", "'' html")
    hosts = spark.createDataFrame([("big.net", 0.5)], "host string, trust double")
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"))
    joined = join_spread(placed, hosts.hint("shuffle_hash"), ["host"], "page_id", how="left")
    assert joined.count() == 4000 and joined.where("trust = 0.5").count() == 2000
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark would put such small partitions together again
    spark.conf.set(merging, "false")
    try:
        parts = joined.where("trust = 0.5").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(merging)
    assert max(r["count"] for r in parts) < 1000


def test_ranks_match_power_iteration(spark):
    edges = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "a", 1.0), ("c", "a", 2.0), ("c", "b", 2.0)]
    table = spark.createDataFrame([("f", *e) for e in edges], "flow string, source string, target string, weight double")
    seeds = spark.createDataFrame([("f", "a", 2.0), ("f", "c", 2.0)], "flow string, host string, weight double")
    move, start = np.array([[0, .25, .75], [1, 0, 0], [.5, .5, 0]]), np.array([.5, 0, .5])
    rank = start
    for _ in range(24):
        rank = 0.85 * rank @ move + 0.15 * start
    got = {r.host: r["rank"] for r in spread(table, seeds).collect()}
    assert np.allclose([got[h] for h in "abc"], rank)


def test_links_and_parent_domains_make_edges(spark):
    pages = spark.createDataFrame([("m.x.org", '<a href="//Y.org/1"><a HREF=\'http://m.x.org\'><a href="/local">')],
                                  "host string, html string")
    assert {(r.source, r.target) for r in host_edges(pages).collect()} == {
        ("m.x.org", "y.org"), ("m.x.org", "x.org"), ("x.org", "m.x.org")}


def test_sketches_recover_what_differs(spark):
    rng = np.random.default_rng(1)
    old = [rng.integers(-2**62, 2**62, n) for n in (0, 1, 5, 300, 40)]
    new = [old[0], np.append(old[1], old[1]), old[2][::-1].copy(), rng.integers(-2**62, 2**62, 200), old[4][5:]]
    assert np.allclose(likeness(old, new), [1.0, 0.5, 1.0, 0.0, 35 / 40])
    assert fingerprint([old[2]]) == fingerprint([new[2]]) != fingerprint([old[1]])
    pairs = spark.createDataFrame([("a\nb\nc", "a\nc\nd\ne"), (None, "")], "old string, new string")
    sizes = changed_paragraphs(pairs, "old", "new").select(F.size("removed"), F.size("added")).collect()
    assert [tuple(r) for r in sizes] == [(1, 2), (0, 0)]


def test_each_document_meets_the_next(docs):
    ids = [7, 3, 900, 12, 5, -4]
    for parts in (1, 4, 50):
        got = {r.doc_id: r.next_text for r in with_next_text(docs([f"t{i}" for i in ids], ids), parts).collect()}
        assert got == {900: "t12", 12: "t7", 7: "t5", 5: "t3", 3: "t-4", -4: "t900"}
    assert [r.next_text for r in with_next_text(docs(["only"]), 4).collect()] == ["only"]
    assert with_next_text(docs([None]).limit(0), 4).count() == 0
