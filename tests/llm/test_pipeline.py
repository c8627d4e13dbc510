"""Integration tests for the corpus pipeline and its stages."""

from __future__ import annotations

import corpus_pipeline
from tests.comparison import get_test_data_dir
from tests.llm.test_secret_scan import report


def test_downstream_stages_accept_unfiltered_input(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    assert (
        corpus_pipeline.mask_secrets(spark, docs_df, corpus).count() == docs_df.count()
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, corpus)
    assert mixed_df.subtract(docs_df.select(*corpus_pipeline.COLUMNS)).count() == 0


def test_pipeline_is_deterministic(spark):
    def run_and_collect() -> list[tuple]:
        segments_df = corpus_pipeline.run(spark, get_test_data_dir("sf0.001"))
        return sorted(segments_df.drop("ids").collect())

    assert run_and_collect() == run_and_collect() != []
