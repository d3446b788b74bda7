"""Pack tokenised documents into as few training sequences as possible.

Only a histogram of piece lengths is collected to the driver, with at most one row per valid length.
``bin_patterns`` uses it to build a bin-packing plan for the whole corpus. Spark then ranks the
pieces of each length and assigns each piece to the slot planned for its rank.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    pmod,
    raise_error,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mixlens.llm import bin_patterns
from mixlens.llm.scratch import lean_settings
from mixlens.plans.partitioning import get_parallelism
from mixlens.plans.staging import stage

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def _build_slots(
    spark: SparkSession, patterns: list[bin_patterns.Pattern]
) -> DataFrame:
    """Map each length in each pattern to a range of piece ranks and its first sequence and offset."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_bin in pattern.contents:
            first_rank = assigned_counts[length]
            assigned_counts[length] += pattern.bins * pieces_per_bin
            slot = (
                length,
                first_rank,
                assigned_counts[length],
                pieces_per_bin,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            offset += length * pieces_per_bin
        sequence_id += pattern.bins
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (doc_id, piece, length, ...) a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and have no gaps. Pieces of
    equal length are assigned by a hash of their ids. Every row is assigned exactly once, including
    duplicates and rows with null ids. Existing ``sequence_id`` and ``offset`` columns are replaced;
    other columns are preserved. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    length = length.otherwise(raise_error(f"A length is not from 1 to {capacity}"))
    # One length may account for most of the corpus, so salt the ranking window to avoid skew,
    # with as many salt values as there are tasks.
    salt = pmod(xxhash64("doc_id", "piece"), get_parallelism(pieces.sparkSession))
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*"), length, salt)
    with lean_settings(pieces.sparkSession):
        salted = stage(wrapped.toDF("row", "length", "lane"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    salt_counts = stage(
        salted.groupBy("length", "lane").count().withColumn("before", rank_offset)
    )
    histogram = dict(salt_counts.groupBy("length").sum("count").collect())
    # The plan has only a few patterns per length, so the capacity bounds the broadcast size.
    slots = broadcast(
        _build_slots(pieces.sparkSession, bin_patterns.plan_bins(histogram, capacity))
    )

    rank_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted.join(salt_counts.hint("shuffle_hash"), ["length", "lane"])
        .withColumn("rank", col("before") + row_number().over(rank_window) - 1)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows (sequence_id, doc_ids, lengths, ids)."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
