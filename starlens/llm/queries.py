"""Queries that run the corpus operators over the given tables, one function of (spark, tables folder) each."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.fingerprints import fingerprint, likeness, paragraph_digests, with_next_text
from starlens.llm.joins import join_spread
from starlens.llm.manifest import fold, merkle_proofs, proof_digest, row_digest
from starlens.llm.near_duplicates import near_duplicates
from starlens.llm.packing import pack_by_length
from starlens.llm.piece_sampling import sample_pieces
from starlens.llm.quality import fit_quality
from starlens.llm.sharding import kd_shards, text_position
from starlens.llm.token_files import read_documents, token_digests, write_token_files
from starlens.llm.tokens import default_tokenizer, with_token_counts
from starlens.llm.toxicity import fit_toxicity
from starlens.llm.url_trust import judge_pages
from starlens.llm.vector_codes import encode_vectors
from starlens.llm.vector_search import nearest_neighbours
from starlens.llm.web_archives import assign_records, read_chunks, write_archives
from starlens.operators.running import running_totals
from starlens.plans.workspace import materialize, run_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _held_out() -> F.Column:
    """A third of the documents, by a checksum of their id: no classifier learns from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = fit_toxicity(documents, labels.where(~_held_out()))
    return documents.select("doc_id", model.score(F.col("text")).alias("score")).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Ratings from the labels: 0 poor, 1 well written but toxic, 2 well written and clean."""
    clean = F.when(F.col("toxic") == 1, 0).otherwise(1)
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 1 + clean).alias("grade"))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep, learned outside the held-out third."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = fit_quality(documents, quality_ratings(labels.where(~_held_out())), grades=3)
    return documents.select("doc_id", model.grade(F.col("text")).alias("grade")).select(
        "doc_id", _held_out().alias("held_out"), "grade.*", (F.col("grade.p_wanted") >= 0.5).alias("kept"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, dealt into padded batches for training."""
    documents = _table(spark, sf_dir, "documents")
    return pack_by_length(with_token_counts(documents, "text", "doc_id", default_tokenizer()))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, like metadata together."""
    documents = _table(spark, sf_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    checked = documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    dimensions = {"size": F.log2(size), "lang": text_position("lang"), "source": text_position("source")}
    return kd_shards(checked, dimensions, size, shards=16, keep=("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, sf_dir, "documents"), path, default_tokenizer(), end_id=2)
    digests = materialize(token_digests(read_documents(spark, path)))
    return running_totals(digests, [], ["doc_id"], F.col("n_tokens"), "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version, and compare it with that version and with the next document.

    The edit replaces the last third of a text by the start of the next document.
    """
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = with_next_text(_table(spark, sf_dir, "documents"), parts).withColumn("n_chars", F.length("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - third), F.substring("next_text", F.lit(1), third))

    def compare(own: pd.Series, changed: pd.Series, following: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"fingerprint": fingerprint(own), "edited_fingerprint": fingerprint(changed),
                             "near_edited": likeness(own, changed), "near_next": likeness(own, following)})

    compared = F.pandas_udf(compare, "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    digests = texts.withColumn("edited", edited).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(c)).alias(c) for c in ("text", "edited", "next_text")])
    return digests.withColumn("_", compared("text", "edited", "next_text")).select(
        "doc_id", "n_chars", "edited_sha256", "_.*")


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document into SentencePiece pieces."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(_table(spark, sf_dir, "documents"), model)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


#: Which hosts and paths are allowed or blocked outright.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules or else by its host's standing in the link graph."""
    return judge_pages(_table(spark, sf_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and report what the archives hold."""
    archives = write_archives(assign_records(_table(spark, sf_dir, "pages")), run_folder(spark, "web-archives"))
    return read_chunks(archives, with_data=False).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def dataset_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents' Merkle root, each one's proof, and whether a copy with some altered texts still fits it.

    In a fifth of the documents, chosen by a checksum of their id, the copy has no capital letters from A to Z.
    """
    documents = _table(spark, sf_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = documents.select(
        "doc_id", "source", row_digest([*values, F.col("text")]).alias("digest"),
        F.when(altered, row_digest([*values, F.translate("text", capitals, capitals.lower())])).alias("altered"))
    proofs = merkle_proofs(found, "source", "doc_id", "digest", ["altered"])
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         fold(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as 16 codebook indexes, with its error and the summed error of its label."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    coded, books = encode_vectors(vectors)
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    coded = materialize(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_spread(coded, by_label, ["label"], "vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
