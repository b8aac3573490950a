"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyard.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_rows,
    random_words,
    read_vocabulary,
)
from tests.support import rows

BENCHMARK_ITEM = random_words("item", 20)


def write_corpus(spark, data_dir, table):
    docs = documents(spark, table, lang=["xx"] * len(table)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [" ".join(BENCHMARK_ITEM)]}),
        f"{data_dir}/benchmark.parquet",
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = random_words("clean", 200)
    # The password is a dummy value for this test.
    texts = [
        clean,
        [*clean, "more"],
        random_words("leak", 50) + BENCHMARK_ITEM[3:15],
        "log in with password=correct-horse-7 today",
    ]
    docs = write_corpus(spark, tmp_path, [*make_numbered_rows(texts), *EDGE_CASE_ROWS])
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids[name] = {
            row[0]
            for row in rows(
                input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
            )
        }
    assert list(dropped_ids.values()) == [
        {9001, 9002, 9003, 9005, None},
        {1, 9010},
        {2},
        set(),
    ]
    assert rows(docs.filter("doc_id = 3").select("text", "n_chars")) == [
        ("log in with [SECRET] today", 26)
    ]

    tokens_by_doc = dict(
        rows(
            corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select(
                "doc_id", "ids"
            )
        )
    )
    assert set(tokens_by_doc) == {row[0] for row in rows(docs)}
    assert (
        Tokenizer.from_str(read_vocabulary()).decode(
            np.frombuffer(tokens_by_doc[3], "<u4")[:-1]
        )
        == "log in with [SECRET] today"
    )


@pytest.mark.parametrize("table", [[], [(7, "a few words")]])
def test_empty_and_single_document_corpora(spark, tmp_path, table):
    write_corpus(spark, tmp_path, table)
    assert rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "length")
    ) == [(7, 4)] * len(table)
