"""Packing, sharding, token files and sampled pieces on rows made up for the test."""

import itertools
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.packing import best_bounds, pack_by_length
from starlens.llm.piece_sampling import decode, piece_table, sample_block, sample_pieces
from starlens.llm.sharding import kd_shards
from starlens.llm.token_files import read_documents, token_digests, write_token_files
from starlens.llm.tokens import default_tokenizer, encode_text

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", None, "  two  spaces ", "a▁b\x00", "漢字 é😀\r\n\tx", "it's 42, ok... no²", "<|endoftext|> end", "x" * 3000, "word " * 5000]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 40), st.integers(1, 9), min_size=1, max_size=8), st.integers(1, 4))
def test_bounds_pad_least(histogram, buckets):
    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in histogram.items())

    top = max(histogram)
    choices = [c for k in range(1, buckets + 1) for c in itertools.combinations(sorted(histogram), k) if top in c]
    assert padding(best_bounds(histogram, buckets)) == min(map(padding, choices))


def test_every_token_is_packed_once(spark):
    lengths = {i: i * 37 % 301 for i in range(200)} | {200: 5000, 201: 0}
    rows = spark.createDataFrame([*lengths.items(), (None, None), (None, 7)], "doc_id long, n_tokens long")
    packed = pack_by_length(rows, max_length=256, buckets=5, token_budget=1024).collect()
    for doc, n in lengths.items():
        parts = sorted((r.start, r.length) for r in packed if r.doc_id == doc)
        assert sum(x for _, x in parts) == n and all(a + x == b for (a, x), (b, _) in zip(parts, parts[1:]))
    assert sum(r.doc_id is None for r in packed) == 2
    places = {(r.padded_length, r.batch, r.slot) for r in packed}
    assert len(places) == len(packed)
    assert all((r.slot + 1) * r.padded_length <= 1024 and r.length <= r.padded_length for r in packed)
    assert pack_by_length(rows.limit(0)).count() == 0


def test_shards_weigh_the_same_with_one_hot_source(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "1 + id * 7919 % 500 bytes", "if(id % 3 = 0, 0, id % 40) source")
    placed = kd_shards(rows, {"source": F.col("source"), "bytes": F.col("bytes")}, F.col("bytes"), shards=7).collect()
    weights = [sum(r["size"] for r in placed if r.shard == s) for s in range(7)]
    assert max(weights) - min(weights) <= 500 * 3
    for s in range(7):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    by_target = kd_shards(rows, {"bytes": F.col("bytes")}, F.col("bytes"), target_bytes=100_000)
    assert by_target.select("shard").distinct().count() == -(-sum(weights) // 100_000)
    assert kd_shards(rows.limit(0), {"bytes": F.col("bytes")}, F.col("bytes"), shards=4).count() == 0


def test_equal_texts_share_a_shard_unless_its_end_falls_among_them(spark):
    rows = spark.range(4000).selectExpr("id doc_id", "10 bytes", "id % 100 checksum")
    placed = kd_shards(rows, {"bytes": F.col("bytes")}, F.col("bytes"), shards=8, keep=("checksum",)).collect()
    where = {(r.checksum, r.shard) for r in placed}
    assert len(where) <= 100 + 7


def test_token_files_hold_the_plain_ids(spark, docs, scratch):
    write_token_files(docs(ODD), f"{scratch}/ids", default_tokenizer(), end_id=2)
    plain = Tokenizer.from_file(default_tokenizer())
    plain.encode_special_tokens = True
    got = {r.doc_id: r for r in token_digests(read_documents(spark, f"{scratch}/ids")).collect()}
    for i, text in enumerate(ODD):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i].n_tokens == len(ids) and got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert [r.doc_id for r in read_documents(spark, f"{scratch}/ids", [3]).collect()] == [3]


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(" \n\t'ab.,!_4é漢²\x1c\x85"), max_size=12))
def test_cached_ids_equal_plain_ids(text):
    ids = np.frombuffer(encode_text(text, default_tokenizer()), np.uint32).tolist()
    assert ids == Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids


def test_sampled_pieces_decode_and_repeat(docs):
    first = {r.doc_id: r for r in sample_pieces(docs(ODD), MODEL).collect()}
    again = {r.doc_id: r for r in sample_pieces(docs(ODD).repartition(5), MODEL).collect()}
    assert first == again and all(r.lossless for r in first.values())
    other = {r.doc_id: r for r in sample_pieces(docs(ODD), MODEL, seed=1).collect()}
    assert other[8].pieces != first[8].pieces


def test_pieces_are_drawn_by_weight():
    table, word = piece_table(MODEL, 1.0), "them"
    whole, ids = b" " + word.encode(), {p: i for i, p in enumerate(table.plain) if table.next.any() and len(p)}
    ways = {}
    for cuts in itertools.product([0, 1], repeat=len(whole) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(whole)]
        parts = [whole[a:b] for a, b in zip(at, at[1:])]
        if all(ids.get(p, 0) > 258 for p in parts):
            ways[tuple(ids[p] for p in parts)] = np.exp(sum(table.log_weight[ids[p]] for p in parts))
    drawn = [tuple(x.tolist()) for x in sample_block([word] * 20_000, np.arange(20_000) * 7919, table)]
    assert decode(drawn[0], table) == word
    for way, weight in ways.items():
        assert abs(drawn.count(way) / 20_000 - weight / sum(ways.values())) < 0.02
