"""The corpus pipeline, stage by stage, on small documents made up for the tests."""

from __future__ import annotations

import pytest
import tiktoken

import corpus_pipeline
from cartwright.llm import byte_bpe
from tests.llm.test_text_operators import WORDS, prose

ITEM = "If Anna drives 120 km in 2 hours then how fast does Anna drive on the whole road"
#: ``class_id`` and ``id`` are names that the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, class_id string, id int"
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, texts):
    return spark.createDataFrame([(id, text, None, "web", "clash", 7) for id, text in texts], COLUMNS)


@pytest.fixture()
def folder(spark, scratch):
    """A folder with 80 labelled documents, of which those with odd ids are good, and a benchmark."""
    texts = [(at, prose(at, 60) if at % 2 else " ".join([WORDS[at % 7]] * (50 + at))) for at in range(80)]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(at, at % 2) for at in range(80)] + [(None, 1), (3, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def kept(stage, spark, docs, folder):
    found = STAGES[stage](spark, docs, folder)
    assert found.schema == docs.schema
    return sorted((row.doc_id for row in found.collect()), key=lambda id: (id is None, id))


def test_good_documents_stay(spark, folder):
    assert kept("quality", spark, spark.read.parquet(f"{folder}/documents.parquet"), folder) == list(range(1, 80, 2))


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    text = prose(1, 80)
    docs = [(4, text), (2, text.upper()), (9, text + " more"), (2, text.upper()), (5, prose(2, 80)), (5, prose(2, 80)),
            (6, None), (7, None), (8, ""), (10, "..."), (None, text), (11, prose(3, 30_000))]
    assert kept("near duplicates", spark, documents(spark, docs), folder) == [2, 5, 6, 7, 8, 10, 11, None]


def test_documents_with_a_benchmark_item_go(spark, folder):
    docs = [(1, f"{prose(1, 30)} {ITEM}"), (1, f"{prose(1, 30)} {ITEM}"), (2, prose(2, 80)), (2, prose(2, 80)), (3, None), (4, ""),
            (5, f"{prose(5, 30_000)} {ITEM.replace('120', '75')} {prose(6, 30_000)}"), (None, ITEM)]
    assert kept("benchmark leaks", spark, documents(spark, docs), folder) == [2, 2, 3, 4, None]


def test_encoding_equals_the_public_tokenizer(spark, folder):
    ranks = byte_bpe.load_ranks(byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {1: prose(1, 50), 2: None, 3: "", 4: "<|endoftext|> 日本"}
    found = STAGES["encoding"](spark, documents(spark, texts.items()), folder).collect()
    assert {row.doc_id: row.token_ids for row in found} == {id: encoding.encode_ordinary(text or "") for id, text in texts.items()}
    assert all(row.n_tokens == len(row.token_ids) for row in found)


@pytest.mark.parametrize("stage", STAGES)
def test_no_documents_give_no_documents(spark, folder, stage):
    assert STAGES[stage](spark, documents(spark, []), folder).count() == 0


def test_the_whole_run_keeps_good_documents(spark, folder):
    assert sorted(row.doc_id for row in corpus_pipeline.run(spark, folder).collect()) == list(range(1, 80, 2))
