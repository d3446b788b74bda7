"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the directory of the corpus tables. All but the last stage preserve the input columns. See each
operator for its handling of null, empty, very long and duplicate rows. Empty input stays empty.

No stage leaves Python UDFs in the plan it returns. They would run with the caller's Arrow batch
size, and an executor retains the memory of its largest batch through all later stages.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from mixlens.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    tokenizing,
    toxicity,
)
from mixlens.llm.jobs import SEQUENCE_TOKENS, default_tokenizer_path, read_table
from mixlens.llm.scratch import stage_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return stage_with_cleanup(
        spark, partial(toxicity.without_toxic, docs, toxicity.fit(*training_dfs))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left blank."""
    return line_dedup.apply_line_dedup(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    return near_dedup.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return stage_with_cleanup(
        spark, partial(decontamination.without_contaminated, docs, benchmark_df)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning chunks to sequences for ``packing.build_sequences``.

    Columns: doc_id, piece, start, length, ids, ids_crc32, sequence_id and offset.
    """
    chunks_df = tokenizing.tokenize_and_chunk(
        docs, default_tokenizer_path(), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
