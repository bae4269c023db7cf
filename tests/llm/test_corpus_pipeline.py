import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from payrail.llm.common import read_table, stage
from tests.conftest import data_dir
from tests.llm.texts import documents, odd_texts


def test_stages_keep_the_columns_and_take_effect(spark):
    root = os.path.join(data_dir(), "sf0.001")
    docs = read_table(spark, root, "documents").withColumn("score", F.lit("x")).withColumn("n", F.lit(1))
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), "test")
        if function is not STAGES[-1][1]:
            assert docs.columns == columns, name
        after = {r.doc_id: r.text for r in docs.collect()}
        assert set(after) <= set(before) and len(after) > 0.6 * len(before), name
        assert after != before, name
        before = after


@pytest.mark.parametrize("name, function", STAGES)
def test_odd_and_no_documents(spark, name, function):
    root = os.path.join(data_dir(), "sf0.001")
    docs = documents(spark, odd_texts(), extra="mix")
    assert function(spark, docs, root).select("doc_id").distinct().count() <= docs.count()
    assert function(spark, docs.limit(0), root).count() == 0


def test_whole_run(spark):
    root = os.path.join(data_dir(), "sf0.001")
    mix = run(spark, root)
    assert mix.columns == ["shard", "slot", "position", "source", "doc_id", "text"]
    assert 0 < mix.select("doc_id").distinct().count() < read_table(spark, root, "documents").count()
