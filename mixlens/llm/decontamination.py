"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Text is normalised by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. The
automaton indexes every word n-gram of every benchmark item and scans each normalised document
once. Matches are mapped back to offsets in the original text.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from mixlens.llm.documents import (
    document_key,
    key_documents,
    make_text_udf,
    broadcast_per_worker,
    encode_utf8,
    join_document_results,
)
from mixlens.plans.joins import union_all
from mixlens.plans.staging import stage, stage_with_metrics

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = bytes(
    code if re.match(WORD_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()
_HIT_SCHEMA = (
    "struct<first_word: int, end_word: int, start: int, end: int, item_id: string>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting n-gram overlap with a benchmark.

    Attributes:
        window_words: N-gram size in words. Shorter items are matched in full.
        text_columns: Benchmark text columns, such as question and answer, matched independently.
        max_window_bytes: Approximate broadcast size limit per automaton. The automaton itself uses
            about 50 times as much memory. Larger benchmarks are sharded, with one scan per shard.
    """

    window_words: int = 10
    text_columns: Sequence[str] = ("text",)
    max_window_bytes: int = 8 << 20


def _extract_ngrams(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return distinct (window, item_id) rows, with n-grams space-padded to match whole words."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    last_start = greatest(size("words") - overlap.window_words + 1, lit(1))
    ngram = array_join(F.slice("words", col("first"), overlap.window_words), " ")
    return (
        benchmark.select(item_id, explode(array(*overlap.text_columns)).alias("text"))
        .select(
            "item_id",
            regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
        )
        .filter(size("words") > 0)
        .withColumn("first", explode(sequence(lit(1), last_start)))
        .select(concat(lit(" "), ngram, lit(" ")).alias("window"), "item_id")
        .distinct()
    )


def _build_automaton(windows: list[tuple[str, str]]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes that maps each n-gram to its word count and item ids."""
    item_ids_by_ngram = defaultdict(list)
    for ngram, item_id in windows:
        item_ids_by_ngram[ngram.encode().decode("latin-1")].append(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, item_ids))
    automaton.make_automaton()
    return automaton


def _scan(data: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple]]:
    """Return a text's word count and hits, merging overlapping or adjacent matches per item."""
    words = data.translate(_NORMALISATION_TABLE).split()
    normalised = f" {b' '.join(words).decode('latin-1')} "
    spans_by_item = defaultdict(list)
    prev_offset = end_word = 0
    for end_offset, (ngram_size, item_ids) in (
        automaton.iter(normalised) if len(automaton) else ()
    ):
        end_word += normalised.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        for item_id in item_ids:
            first_word = end_word - ngram_size
            while (
                spans_by_item[item_id] and spans_by_item[item_id][-1][1] >= first_word
            ):
                first_word = min(first_word, spans_by_item[item_id].pop()[0])
            spans_by_item[item_id].append((first_word, end_word))
    if not spans_by_item:
        return len(words), []
    word_offsets = [
        word.span()
        for word in re.finditer(WORD_PATTERN, data.decode("utf-8", "replace"))
    ]
    return len(words), [
        (first, end, word_offsets[first][0], word_offsets[end - 1][1], item_id)
        for item_id, item_spans in spans_by_item.items()
        for first, end in item_spans
    ]


def _build_scanner(windows: DataFrame) -> Callable[[Column], Column]:
    get_automaton = broadcast_per_worker(
        windows.sparkSession, _build_automaton, list(map(tuple, windows.collect()))
    )
    return_type = f"struct<n_words: long, hits: array<{_HIT_SCHEMA}>>"
    return make_text_udf(lambda data: _scan(data, get_automaton()), return_type)


def _build_scanners(
    benchmark: DataFrame, overlap: OverlapConfig
) -> Iterator[Callable[[Column], Column]]:
    """Yield one scanner UDF per benchmark shard, sharding only above ``max_window_bytes``."""
    total_bytes = F.sum(octet_length("window") + octet_length("item_id"))
    ngrams, metrics = stage_with_metrics(
        _extract_ngrams(benchmark, overlap), size=total_bytes
    )
    n_shards = math.ceil((metrics.get("size") or 1) / overlap.max_window_bytes)
    for shard in range(n_shards):
        yield _build_scanner(
            ngrams.filter(pmod(xxhash64("window", "item_id"), n_shards) == shard)
        )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each input ``row`` with n_words and hits. A single automaton needs no shuffle."""
    scanners = _build_scanners(benchmark, overlap)
    first_scan = next(scanners)(encode_utf8("row.text"))
    scanned = (
        key_documents(docs)
        .withColumn("scan", first_scan)
        .select("doc", "row", "scan.*")
    )
    texts = docs.select(document_key(), "text")
    extra_scans = [
        stage(texts.select("doc", explode(scanner(encode_utf8())["hits"]).alias("hit")))
        for scanner in scanners
    ]
    if not extra_scans:
        return scanned
    extra_hits = (
        union_all(extra_scans).groupBy("doc").agg(collect_set("hit").alias("more"))
    )
    hits = concat("hits", coalesce("more", array()))
    return join_document_results(scanned, extra_hits).withColumn("hits", hits)


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by the sorted hits, counting overlaps once."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = greatest(acc["reached"], hit["end_word"])
        new_words = max_end - greatest(acc["reached"], hit["first_word"])
        return struct(
            max_end.alias("reached"), (acc["words"] + new_words).alias("words")
        )

    initial_state = struct(lit(0).alias("reached"), lit(0).alias("words"))
    return aggregate(hits, initial_state, merge_hit)["words"].cast("long")


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find all document passages that match ``benchmark`` (item_id and text columns).

    Returns one row per input row: doc_id, n_words, n_hit (words covered by any matched n-gram) and
    ``hits``. A hit is a maximal run of n-grams from one item: first_word, end_word, start and end
    (code point offsets in the original text), and item_id as a string. If several items match the
    same passage, all are listed.

    Null or empty texts and items have no words, and text is never truncated. A null item_id is
    treated as empty, and items that share an id count as one. Document rows are scanned
    independently, so null ids, duplicate ids and duplicate rows do not affect the results. Other
    columns are ignored.
    """
    scanned = _scan_documents(docs, benchmark, overlap).withColumn(
        "hits", sort_array("hits")
    )
    n_hit = _count_covered_words(col("hits")).alias("n_hit")
    return scanned.select("row.doc_id", "n_words", n_hit, "hits")


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Filter ``docs`` to rows with no hits (see ``find_benchmark_hits``), keeping all columns."""
    return (
        _scan_documents(docs, benchmark, overlap)
        .filter(size("hits") == 0)
        .select("row.*")
    )
