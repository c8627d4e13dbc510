"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the source table directory. All but the
last return the ``documents`` schema. Every stage processes texts without truncation, ignores extra
columns regardless of their names, and returns no rows for empty input. Run it with

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm.jobs import packed_pieces, rotating_weights
from tablegraph.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tablegraph.llm.mixing import plan_mix
from tablegraph.llm.secret_scan import find_secrets, redact_secrets
from tablegraph.llm.simhash import drop_near_duplicates
from tablegraph.scratch import save
from tablegraph.session import build_session
from tablegraph.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.6


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to documents with a dominant language and set ``lang`` to that language.

    The model is trained on the documents' own labels. Null texts and texts without letters are
    dropped, as are all rows if no document is labelled. Duplicate rows are classified individually,
    ties go to the first language, extra columns are dropped, and empty input gives empty output.
    """
    identified = identify_languages(docs.select(*COLUMNS), train_language_model(docs))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identified.filter(is_confident)
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Null and empty texts form one group, as do duplicate rows. Texts are compared in full, extra
    columns are dropped, and empty input gives empty output.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the text with a placeholder.

    All rows are preserved, including duplicates, and null texts stay null. Extra columns are
    dropped, and empty input gives empty output.
    """
    scanned = find_secrets(docs.select(*COLUMNS))
    masked = scanned.withColumn("text", redact_secrets(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, then shuffle the result.

    Copies keep the original document id. A null source is weighted like any other, and a null text
    counts as zero words. Texts are not truncated, extra columns are dropped, and empty input gives
    empty output.
    """
    docs = docs.select(*COLUMNS)
    mixed = plan_mix(docs, rotating_weights(docs)).take(docs)
    # Packing combines adjacent rows, so shuffle first to spread out sources and copies.
    sort_key = F.xxhash64("doc_id", "text", "epoch")
    shuffled = (
        mixed.withColumn("place", sort_key)
        .repartition("place")
        .sortWithinPartitions("place")
    )
    return shuffled.select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed chunks of every row, duplicates included, with token ids and positions.

    A null or empty text becomes a single end token, and a long text spans several sequences. Extra
    columns are dropped, and empty input gives empty output.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_dedup", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = checkpoint.rows, checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
