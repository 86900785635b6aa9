"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in shuffled order, up to ``repeats`` times
over.  A queued copy finishes at the virtual time (words of its source so far) /
(weight of the source).  The mix is the whole queue sorted by finish time and
cut where the budget is used up: sources advance in step with their weights, and
a source that has run out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.tables import running_total, stored, word_count

WEIGHTS = (5, 2, 1)
#: Rows that one task sorts at a time, on average.
BLOCK_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = 3) -> DataFrame:
    """Per source (columns source, source_size): weight and target, the words the mix should take.

    Sources take ``weights`` in turn, by code point with null last.  Targets
    share the sum of all sizes by weight, but none exceeds ``repeats`` times its
    source; the excess goes to the others by weight.
    """
    everyone = Window.partitionBy(F.lit(0))
    named = everyone.orderBy(F.col("source").isNull(), "source")
    # Sources fill up in the order of size / weight: the virtual time at which each runs out.
    order = everyone.orderBy("full_at", F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    level = (F.col("budget") - F.col("full_before")) / F.col("open_weight")
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("most", F.col("source_size") * repeats)
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everyone))
            .withColumn("full_before", F.sum("most").over(order) - F.col("most"))
            .withColumn("open_weight", F.sum("weight").over(everyone) - F.sum("weight").over(order) + F.col("weight"))
            .withColumn("level", F.max(F.when(F.col("full_at") >= level, level)).over(everyone))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
            .select("source", "source_size", "weight", F.coalesce("target", F.lit(0.0)).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = 3, seed: int = 11,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``size`` counts words, ``copies`` says how often the mix holds the document
    and ``taken`` is size * copies.  Null and blank texts have size 0, take no
    budget and are held once.  Repeated rows are documents of their own.  The
    result depends on the rows and ``seed`` only, not on how rows are
    partitioned.  An empty table gives no rows.
    """
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                              word_count(F.col(text_column)).alias("size"))
                  .withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "size")))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    blocks = rows.count() // BLOCK_ROWS + 1
    queue = rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    queue = queue.withColumn("block", F.pmod("shuffled", F.lit(blocks)))
    queue = stored(running_total(queue, ["source"], "block", ["shuffled", "doc_id"], "size", "ahead"))

    # A copy takes its place by the middle of its words, so the cut leaves a source half a document off at most.
    def place(copy: Column) -> Column:
        return (copy * F.col("source_size") + F.col("ahead") + F.col("size") / 2) / F.col("weight")

    shares = queue.groupBy("source").agg(F.max("source_size").alias("size"), F.max("weight").alias("weight"))
    budget, all_weights = shares.agg(F.sum("size"), F.sum("weight")).first()
    if not budget:
        return queue.select("doc_id", "source", "size", "source_size", "target", F.lit(1).alias("copies"),
                            F.lit(0).cast("long").alias("taken"))
    # The weights bound the words that can finish in a range of virtual time.
    copies = (queue.where("size > 0").select("size", "shuffled", "doc_id", *[F.col(c) for c in ("source_size", "ahead", "weight")],
                                             F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy"))
              .withColumn("finish", place(F.col("copy")))
              .select("size", "shuffled", "doc_id", "finish",
                      F.floor(F.col("finish") * (all_weights * blocks / budget)).alias("range")))
    ordered = running_total(copies, [], "range", ["finish", "shuffled", "doc_id"], "size", "used")
    cut = ordered.where(F.col("used") + F.col("size") <= budget).agg(F.max("finish")).first()[0] or 0.0
    held = sum((place(F.lit(k)) <= cut).cast("int") for k in range(repeats))
    return (queue.withColumn("copies", F.when(F.col("size") > 0, held).otherwise(1))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
