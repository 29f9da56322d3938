"""Build an inventory of the cleaning runs' output folder, using only its contents and without modifying it.

Listing and marker reads run on the executors, so no objects, snapshots or runs are collected to the driver.
"""

import json
import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_extract,
    struct,
    when,
)

from paysift.operators.lookups import checkpoint
from paysift.operators.store_audit import (
    RUN_PARTITION_PATTERN,
    snapshot_folders,
    snapshot_markers,
)
from paysift.schema import RAW_SUFFIX, SOURCE_COLUMN
from paysift.sources.listing import Listing, list_objects
from paysift.sources.runs import ATTEMPTS_FOLDER, file_stem, parse_run_label
from paysift.sources.storage import HIDDEN_PREFIXES
from paysift.sources.stores import Store, map_batches, open_store
from paysift.sources.tables import write_table

_SNAPSHOT_METADATA_SCHEMA = (
    f"run_label string, stem string, {SOURCE_COLUMN} string, n_rows bigint"
)
_SNAPSHOT_KEYS = ["run_label", "stem"]


def write_store_listing(
    spark: SparkSession, folder: str, store_name: str, table_path: str
) -> DataFrame:
    """Write a recursive listing of ``folder`` to a new table with the ``store_objects`` schema.

    Keys are relative to ``folder``, so pass an empty ``prefix`` to the store audits. Timestamps are in
    UTC, and checksums are null because no objects are read.
    """
    return _stored(list_objects(spark, folder), store_name, table_path)


def build_inventory(
    spark: SparkSession, output_folder: str, store_name: str, table_path: str
) -> DataFrame:
    """Write a listing as :func:`write_store_listing` does, and return the snapshot status per run and source file.

    ``status`` is ``complete``, ``incomplete`` or ``missing``. ``is_superseded`` is true if a later run has a
    complete snapshot of the same file. A file that had no records in a run is reported as missing.

    File names and row counts come from the snapshot markers. If a marker is corrupt or empty (as other writers
    leave it), the count comes from the Parquet footers. If a run's metadata does not name a snapshot's source file,
    the name falls back to the file with the same stem in other runs, then to the stem plus ``.txt``.
    """
    listing = list_objects(spark, output_folder)
    objects_df = _stored(listing, store_name, table_path)
    run_objects_df = objects_df.select(
        regexp_extract("object_key", RUN_PARTITION_PATTERN, 1).alias("run_label"),
        "object_key",
    )
    attempts_df = run_objects_df.filter(
        col("object_key").rlike(
            rf"{RUN_PARTITION_PATTERN}{ATTEMPTS_FOLDER}/\d+\.json\z"
        )
    )
    documents_df = snapshot_markers(objects_df, store_name, "").unionByName(
        attempts_df, allowMissingColumns=True
    )
    metadata_df = map_batches(
        listing.spread(documents_df),
        partial(_read_snapshot_metadata, store=open_store(spark, output_folder)),
        _SNAPSHOT_METADATA_SCHEMA,
    )
    metadata_df = (
        metadata_df.groupBy(*_SNAPSHOT_KEYS)
        .agg(F.max(struct("n_rows", SOURCE_COLUMN)).alias("noted"))
        .select("*", "noted.*")
    )
    snapshots_df = checkpoint(
        _parse_run_time(
            snapshot_folders(objects_df, store_name, "").join(
                metadata_df, _SNAPSHOT_KEYS, "left"
            )
        )
    )

    runs_df = (
        _parse_run_time(run_objects_df.select("run_label").distinct())
        .select("run_time")
        .union(snapshots_df.select("run_time"))
    )
    return _compute_snapshot_statuses(
        _resolve_source_names(snapshots_df),
        runs_df.agg(collect_set("run_time")).scalar(),
    )


def _stored(listing: Listing, store_name: str, table_path: str) -> DataFrame:
    objects_df = listing.files.select(
        col("path").alias("object_key"),
        lit(store_name).alias("store_name"),
        "size_bytes",
        "modified_at",
        lit(None).cast("string").alias("checksum"),
    )
    return write_table(objects_df, table_path)


def _parse_run_time(df: DataFrame) -> DataFrame:
    return df.withColumn("run_time", parse_run_label(col("run_label"))).filter(
        col("run_time").isNotNull()
    )


def _resolve_source_names(snapshots_df: DataFrame) -> DataFrame:
    fallback_df = snapshots_df.groupBy("stem").agg(
        F.max(SOURCE_COLUMN).alias("name_elsewhere")
    )
    source_name = coalesce(
        SOURCE_COLUMN, "name_elsewhere", concat("stem", lit(RAW_SUFFIX))
    )
    return (
        snapshots_df.filter(~col("n_rows").eqNullSafe(0))
        .join(fallback_df, "stem")
        .withColumn(SOURCE_COLUMN, source_name)
    )


def _compute_snapshot_statuses(snapshots_df: DataFrame, run_times: Column) -> DataFrame:
    latest_df = snapshots_df.groupBy(SOURCE_COLUMN).agg(
        F.max(when(col("is_complete"), col("run_time"))).alias("latest")
    )
    has_snapshot = col("is_complete").isNotNull()
    return (
        latest_df.withColumn("run_time", run_times)
        .withColumn("run_time", explode("run_time"))
        .join(snapshots_df, ["run_time", SOURCE_COLUMN], "left")
        .select(
            "run_time",
            SOURCE_COLUMN,
            when(col("is_complete"), "complete")
            .when(has_snapshot, "incomplete")
            .otherwise("missing")
            .alias("status"),
            when(col("is_complete"), col("n_rows")).alias("n_rows"),
            coalesce(
                has_snapshot & (col("run_time") < col("latest")), lit(False)
            ).alias("is_superseded"),
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("n_objects", "total_bytes")
            ),
        )
    )


def _read_snapshot_metadata(documents: list[dict], store: Store) -> Iterator[tuple]:
    """Yield snapshot metadata from markers (which have a stem) and attempt records (which do not)."""
    for document in documents:
        run_label, stem, object_key = (
            document["run_label"],
            document["stem"],
            document["object_key"],
        )
        try:
            content = json.loads(store.read_bytes(object_key))
        except (ValueError, FileNotFoundError):
            content = None
        if stem is None:
            source_files = content if isinstance(content, list) else []
            yield from (
                (run_label, file_stem(name), name, None)
                for name in source_files
                if isinstance(name, str)
            )
        elif _is_outcome_marker(content):
            yield run_label, stem, content[SOURCE_COLUMN], content["rows_out"]
        else:
            yield run_label, stem, None, _count_rows_from_footers(
                store, posixpath.dirname(object_key)
            )


def _is_outcome_marker(marker: object) -> bool:
    return (
        isinstance(marker, dict)
        and isinstance(marker.get(SOURCE_COLUMN), str)
        and isinstance(marker.get("rows_out"), int)
    )


def _count_rows_from_footers(store: Store, folder: str) -> int | None:
    """Sum the row counts in the Parquet footers, skipping hidden files because Spark does not read them."""
    visible_entries = (
        entry
        for entry in store.entries(folder)
        if not entry.base_name.startswith(HIDDEN_PREFIXES)
    )
    part_paths = [
        entry.path
        for entry in visible_entries
        if entry.is_file and entry.extension == "parquet"
    ]
    try:
        return sum(
            pq.read_metadata(path, filesystem=store.files).num_rows
            for path in part_paths
        )
    except (ValueError, OSError):
        return None
