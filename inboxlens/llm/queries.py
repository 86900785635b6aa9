"""Corpus jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns a lazy table.

They run the operators of this package on the whole ``documents`` table and
replace texts by digests where the full result would repeat the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import exact_dedup as exact
from inboxlens.llm import (clustering, language, line_quality, line_runs, manifest, mixing, near_dedup, packing, passages,
                           quality_rules, search, sharding)
from inboxlens.llm.tables import ascii_lower, word_count

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(column: str, folds: int) -> Column:
    """Remainder of the CRC-32 of a value's text: a fixed split into training and held-out rows; -1 for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))


def vocabulary_path() -> str:
    """Rank file of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every group of texts that are equal up to the case of A to Z."""
    found = exact.exact_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with its size in bytes for balance reports."""
    placed = sharding.assign_shards(_documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), vocabulary_path())


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = _documents(spark, data_dir).withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language.fit_languages(docs.where("not held_out"))
    return language.predict_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix as large as the corpus holds each document when its sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sources(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def near_dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs, and the one of each group that stays."""
    return near_dedup.near_duplicates(_documents(spark, data_dir), shingle_words=2)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document and whether it passes the rules of its language and source."""
    return quality_rules.judge_quality(_documents(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many went as part of a repeated run, and a digest of the rest."""
    kept = line_runs.drop_repeated_runs(_documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many went with passages of earlier documents, and a digest of the rest."""
    found = passages.drop_repeated_passages(_documents(spark, data_dir))
    kept = F.when(F.col("kept_text").isNull(), F.col("n_words")).otherwise(word_count(F.col("kept_text")))
    return found.select("doc_id", "n_words", (F.col("n_words") - kept).alias("n_removed"),
                        F.coalesce(F.sha2("kept_text", 256), "words_sha256").alias("kept_sha256"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from training."""
    docs = _documents(spark, data_dir).select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = line_quality.fit_line_quality(docs.where("not held_out").join(labels, "doc_id"))
    return line_quality.score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against a copy in which a fifth of the texts lost their capitals."""
    altered = F.when(F.col("text").isNotNull() & (_fold("doc_id", 5) == 0), ascii_lower(F.col("text"))).otherwise(F.col("text"))
    return manifest.build_manifest(_documents(spark, data_dir), found={"text": altered}).drop("source")


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector's cluster among 40, its distance and the spread of the clusters."""
    return clustering.cluster_vectors(_embeddings(spark, data_dir))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest scores for every fiftieth vector."""
    vectors = _embeddings(spark, data_dir)
    return search.top_scores(vectors, vectors.where("vec_id % 50 = 0"))
