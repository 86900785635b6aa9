"""Turns raw documents into packed training sequences, one stored table after each stage.

Every stage takes (spark, docs, data_dir) and decides on all documents that the
stage before it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.exact_dedup import exact_duplicates, sha256
from inboxlens.llm.language import UNKNOWN, fit_languages, predict_languages
from inboxlens.llm.mixing import mix_sources
from inboxlens.llm.near_dedup import near_duplicates
from inboxlens.llm.packing import pack_documents
from inboxlens.llm.queries import vocabulary_path
from inboxlens.llm.tables import ascii_lower, stored
from inboxlens.session import checkpoint_root


def _marks(docs: DataFrame) -> list[str]:
    return [f"in_{name if name in ('doc_id', 'text', 'source') else k}" for k, name in enumerate(docs.columns)]


def _marked(docs: DataFrame) -> DataFrame:
    """The documents with column names that begin with ``in_``, which leaves all others to the stages."""
    return docs.toDF(*_marks(docs))


def _unmarked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents under their own names."""
    return rows.select(_marks(docs)).toDF(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts without letters."""
    model = fit_languages(docs)
    if not model.languages:  # no document is labelled, so there is nothing to tell languages apart by
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _unmarked(predict_languages(_marked(docs), model, text_column="in_text").where(F.col("lang_pred") != UNKNOWN), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest id of every group of equal texts, once if its row is repeated.

    One without an id stays if its whole group has none.
    """
    kept = exact_duplicates(docs).where("kept").select(F.struct("doc_id", "digest").alias("key"))
    keyed = _marked(docs).withColumn("key", F.struct(F.col("in_doc_id").alias("doc_id"), sha256(ascii_lower(F.col("in_text"))).alias("digest")))
    return _unmarked(keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group that shares 80% of its five-word shingles.

    One without an id stays if its whole group has none.
    """
    rows = stored(_marked(docs).withColumn("row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows, id_column="row", text_column="in_text").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("in_doc_id").isNull(), "in_doc_id", F.xxhash64("in_text"), "row")
    kept = (rows.select("row", order.alias("order")).join(groups, "row")
            .groupBy("component_id").agg(F.min("order")["row"].alias("row")))
    return _unmarked(rows.join(kept, "row", "left_semi"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights; the total size stays.

    Documents without an id are told apart by their texts.
    """
    doc_id, text = F.col("in_doc_id"), F.col("in_text")
    keyed = _marked(docs).withColumn("key", F.struct(doc_id.alias("doc_id"), F.when(doc_id.isNull(), sha256(text)).alias("digest")))
    copies = mix_sources(keyed, id_column="key", text_column="in_text", source_column="in_source").where("copies > 0").select(
        F.col("doc_id").alias("key"), F.sequence(F.lit(1), "copies").alias("copies")).dropDuplicates(["key"])
    return _unmarked(keyed.join(copies, "key").withColumn("copy", F.explode("copies")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each writes a table that the next one reads.

    The tables lie in a new folder under ``spark.checkpoint.dir``.
    """
    folder = f"{checkpoint_root(spark)}/inboxlens-corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
