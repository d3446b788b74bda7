"""Job that incrementally updates a collection and recomputes its results after each commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mixlens.jobs.ingest import publish_average, publish_best_partner, summary_row
from mixlens.operators import slices
from mixlens.operators.target import DEFAULT_TARGET
from mixlens.plans.joins import lookup
from mixlens.plans.staging import stage
from mixlens.schemas import FLAT_TABLES
from mixlens.sources.csv_tables import write_csv
from mixlens.sources.files import join_path
from mixlens.sources.results import target_folder_name, resolve_output
from mixlens.sources.tables import read_flat_tables, read_table
from mixlens.stores.collection_store import (
    PLAYLIST_TABLES,
    find_new_catalog_rows,
    open_collection_store,
    build_playlist_upserts,
)
from mixlens.stores.slice_store import find_new_files
from mixlens.stores.table_store import TableStore

_RESULTS_SCHEMA = "stage string, entries long, result double, track2 string, count long, analysed long"


def _ingest_changes(store: TableStore, input_root: str) -> dict[str, DataFrame]:
    files = read_table(store.spark, input_root, "slice_files")
    parsed = stage(
        slices.parse(find_new_files(files, store.read("files")), slices.LENIENT)
    )
    changes = slices.flatten(parsed, slices.LENIENT)
    # A versioned update supersedes all rows of its playlist, even those from late-arriving files.
    versions = stage(store.read("versions", changes["playlists"].select("pid")))
    for table in PLAYLIST_TABLES:
        new_rows = stage(lookup(changes[table], versions, "pid", "left_anti"))
        changes[table] = store.read(table, new_rows.select("pid")).unionByName(new_rows)
    return {"files": parsed, **changes}


def _update_changes(store: TableStore, input_root: str) -> dict[str, DataFrame]:
    updates = read_table(store.spark, input_root, "playlist_updates")
    return build_playlist_upserts(store, updates) | find_new_catalog_rows(
        store, updates
    )


def _analyse_last_commit(store: TableStore, results: TableStore, target: str) -> str:
    """Publish the latest commit's results unless already published, and return its stage name."""
    (stage_name,), commit_id = store.read("stage").first(), store.commits[-1]
    if results.read("summary").filter(col("analysed") == commit_id).isEmpty():
        summary = summary_row(
            store,
            publish_average(store, join_path(results.root, stage_name, "average")),
            publish_best_partner(
                store, target, join_path(results.root, stage_name, "most_similar")
            ),
        )
        labelled = summary.selectExpr(
            "*", f"'{stage_name}' AS stage", f"{commit_id}L AS analysed"
        )
        results.commit({"summary": labelled})
    return stage_name


def maintain_collection(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Bootstrap ``collection`` from the stored tables, ingest slices and apply playlist updates.

    Each stage (stored, ingested, updated) is one commit, after which the output root can be used
    as input to any job. Each stage's average tracks per artist and the target's top co-occurring
    track are written to ``results``. Slices that fail lenient validation are listed in
    ``refused_files``. Subsequent runs skip stages with no changes and never overwrite a newer
    playlist version with an older one. Returns entries, result, track2 and count from each
    stage's most recent run.
    """
    output = resolve_output(spark, input_root, output_root)
    table_names = *FLAT_TABLES, "versions", "files", "stage"
    store = open_collection_store(spark, join_path(output, "collection"), *table_names)
    results_path = join_path(output, "results", target_folder_name(target))
    results = TableStore(
        spark, results_path, {"summary": _RESULTS_SCHEMA}, {"summary": ["stage"]}
    )

    def commit_stage(stage_name: str, changes: dict[str, DataFrame]) -> None:
        store.commit({**changes, "stage": spark.sql(f"SELECT '{stage_name}' AS stage")})

    if not store.commits:
        commit_stage("stored", read_flat_tables(spark, input_root))
    for previous_stage, stage_name, find_changes in (
        ("stored", "ingested", _ingest_changes),
        ("ingested", "updated", _update_changes),
    ):
        is_next_stage = _analyse_last_commit(store, results, target) == previous_stage
        changes = find_changes(store, input_root)
        if is_next_stage or not all(df.isEmpty() for df in changes.values()):
            commit_stage(stage_name, changes)
    _analyse_last_commit(store, results, target)
    write_csv(
        slices.refused_files(store.read("files")), join_path(output, "refused_files")
    )
    return results.read("summary").drop("analysed")
