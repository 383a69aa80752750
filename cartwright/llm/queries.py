"""The text operators applied to whole tables with production settings.

Each function takes the session and the folder of the tables ``documents``, ``pages``,
``benchmark``, ``labels``, ``embeddings`` and ``conversations``. Tokenizer files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import (byte_bpe, chat, decontamination, html_text, language_id, lexical_search, near_duplicates, ngram_model,
                            quality, token_counts, url_filter, vector_index)

#: Which sites the crawl keeps. The longest rule that fits a URL decides.
CRAWL_RULES = (url_filter.Rule("org/", "allow"), url_filter.Rule("example.org/es/", "block"),
               url_filter.Rule("example.org/en/1", "block"), url_filter.Rule("com/fr/", "allow"),
               url_filter.Rule("com/de/", "block"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _remainder(id: str, divisor: int) -> Column:
    """A fold of the rows that depends on the id alone."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % divisor


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the crawl rule that decides on it, and the verdict."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge(pages, "url", CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels; the rest is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _remainder("doc_id", 3) == 1
    model = quality.fit(docs, "doc_id", "text", labels.filter(~held_out), "quality")
    return (docs.select("doc_id", held_out.alias("held_out"), quality.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in tokens, for planning batches and budgets."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return _table(spark, folder, "documents").select("doc_id", token_counts.token_count("text", pieces).alias("n_tokens"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = vector_index.nearest(_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold an item of the benchmark, with the share of it that they hold."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), "doc_id", "text",
                                      _table(spark, folder, "benchmark"), "item_id", "text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: its length in tokens, and digests of ids and decoded bytes."""
    ranks = byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip("text", ranks).alias("both"))
    return encoded.select("doc_id", byte_bpe.token_count("both.ids").alias("n_tokens"),
                          F.sha2("both.ids", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted, and what reads back from it: turns, and texts learned from."""
    formatted = chat.format_conversations(conversations, "conv_id", "turn", "role", "text")
    learned = F.array_join(chat.learned_texts("formatted", F.col("loss_runs")), "")
    read = formatted.select("conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"), learned.alias("learned"))
    whole = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html_text.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder("doc_id", 7) == 2
    model = ngram_model.fit(docs.filter(~held_out), "text")
    scored = docs.select("doc_id", held_out.alias("held_out"), ngram_model.score("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "found.base_score", "found.score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder("doc_id", 4) == 2
    languages = language_id.fit(docs.filter(~held_out), "doc_id", "text", "lang", byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken"))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.identify("text", languages).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def documents_like_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    found = lexical_search.search(_table(spark, folder, "documents"), "doc_id", "text", _table(spark, folder, "benchmark"), "item_id", "text")
    return found.select("item_id", "rank", "doc_id", "score")
