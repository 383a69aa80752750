"""Turns the table ``documents`` into token ids for training a language model.

Each stage takes the session, the documents that the one before kept, and the folder of the
tables. Between stages the documents are written to the cluster's shared folder, so a lost
executor never sets a run back by more than a stage.

Stages find documents by ``doc_id``: what holds for one row holds for all rows with its id, and a
row without an id is never dropped as a copy or a leak. Other columns pass through unchanged,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import byte_bpe, decontamination, near_duplicates, quality
from cartwright.llm.tables import written


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from ``labels``, rejects.

    Null and empty texts stay if at least half of the labelled sample is good. Without labels all stay.
    """
    model = quality.fit(docs, "doc_id", "text", spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    return docs.filter(quality.score("text", model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and one of its rows.

    Null texts and texts without words are no one's duplicates.
    """
    classes = near_duplicates.near_duplicates(docs, "doc_id", "text").filter("doc_id is not null")
    marked = written(classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("copies"))
                     .filter("doc_id != class_id or copies > 1"), "marked")
    repeated = marked.filter("doc_id = class_id")
    once = docs.join(repeated, docs["doc_id"] == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return docs.join(marked, docs["doc_id"] == marked["doc_id"], "left_anti").union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``. Null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, "doc_id", "text", benchmark, "item_id", "text")
    dropped = written(leaks.select("doc_id").distinct(), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, without its text; null and empty texts have none."""
    ids = byte_bpe.encode("text", byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken"), packed=False)
    return (docs.select("doc_id", "lang", "source", ids.alias("token_ids"))
            .withColumn("n_tokens", F.size("token_ids").cast("long")))


STAGES = [("quality", keep_quality), ("near duplicates", drop_near_duplicates),
          ("benchmark leaks", drop_benchmark_leaks), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder.rstrip("/")), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder.rstrip("/"))
