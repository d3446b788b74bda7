"""Synthetic documents and the edge-case rows that every operator must handle."""

import random
import string
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import lit

# Extra columns whose names collide with the operators' own, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc row data spans removed kept line lines node digest hash hits score length ids piece "
    "secrets host features label root _route a.b"
).split()


def random_words(rng, num_words):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(rng, num_words):
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng, words, num_edits):
    """Return text with random words replaced. Few distinct edits are possible, so they recur."""
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(0, len(edited_words), 7)] = "changed"
    return " ".join(edited_words)


_rng = random.Random(0)
_DUPLICATE_TEXT = random_text(_rng, 60)
LONG_TEXT = random_text(_rng, 30_000)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t\n"),
    (-4, "x"),
    (-5, "É\0ñ \N{MULTIPLE MUSICAL NOTES} 日本語\r\ne\N{COMBINING ACUTE ACCENT} " * 3),
    (-6, _DUPLICATE_TEXT),
    (-6, _DUPLICATE_TEXT),
    (-7, random_text(_rng, 20)),
    (-7, random_text(_rng, 20)),
    (None, random_text(_rng, 20)),
    (None, None),
    (2**62, LONG_TEXT),
]


def create_df(spark, rows, **column_types):
    schema = pa.schema(column_types)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    )


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def create_documents_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def distinct_sorted_by_doc_id(rows):
    """Deduplicate rows and sort them by doc_id, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def brute_force_connected_components(sets, threshold):
    """Return the lowest index in each set's connected component, using all-pairs Jaccard similarity."""
    parents = list(range(len(sets)))

    def find_root(index):
        return index if parents[index] == index else find_root(parents[index])

    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= round(100 * threshold) * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([find_root(i), find_root(j)])
            parents[high] = low
    return [find_root(index) for index in range(len(sets))]
