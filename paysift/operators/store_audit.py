"""Audit object-store listings to find what each run wrote, what was published and what can be deleted.

A listing has one row per ``store_name`` and ``object_key``. Keys ending in a slash are folder markers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from paysift.operators.lookups import checkpoint, prepare_lookup
from paysift.sources.storage import SUCCESS_MARKER
from paysift.sources.text import decode_file_name

WORKING_STORE = "cluster"
PUBLISHED_STORE = "published"
OUTPUT_PREFIX = "processed_data/"
# Matches the leading run partition in keys written by this library.
RUN_PARTITION_PATTERN = r"^run_id=(\d{8}T[\d.]+)/"


def _filter_by_prefix(objects_df: DataFrame, store: str, prefix: str) -> DataFrame:
    return objects_df.filter(
        (col("store_name") == store) & col("object_key").startswith(prefix)
    )


def _is_folder_marker() -> Column:
    return col("object_key").endswith("/")


def list_folder(
    objects_df: DataFrame, store: str = WORKING_STORE, prefix: str = OUTPUT_PREFIX
) -> DataFrame:
    """List objects under a prefix with their base names. ``n_same_name`` above 1 means a collision in a flat download."""
    files_df = (
        _filter_by_prefix(objects_df, store, prefix)
        .filter(~_is_folder_marker())
        .select(
            "object_key",
            substring_index("object_key", "/", -1).alias("file_name"),
            "size_bytes",
        )
    )
    # Aggregate and join to avoid skew: marker files share a name, so a window would send them all to one task.
    duplicate_names_df = files_df.groupBy("file_name").count().filter(col("count") > 1)
    return files_df.join(
        prepare_lookup(duplicate_names_df), "file_name", "left"
    ).select(*files_df.columns, coalesce("count", lit(1)).alias("n_same_name"))


def sync_plan(
    objects_df: DataFrame,
    source: str = WORKING_STORE,
    target: str = PUBLISHED_STORE,
    prefix: str = OUTPUT_PREFIX,
) -> DataFrame:
    """Return the objects to ``copy`` or ``recopy`` to the target store, plus any ``orphan`` found only in the target."""

    def list_store(store: str, side: str) -> DataFrame:
        return (
            _filter_by_prefix(objects_df, store, prefix)
            .filter(~_is_folder_marker() & ~col("object_key").contains("/_temporary/"))
            .select(
                "object_key",
                col("size_bytes").alias(f"{side}_size"),
                col("checksum").alias(f"{side}_sum"),
            )
        )

    is_mismatched = (col("source_size") != col("target_size")) | (
        col("source_sum") != col("target_sum")
    )
    action = (
        when(col("target_size").isNull(), "copy")
        .when(col("source_size").isNull(), "orphan")
        .when(is_mismatched, "recopy")
    )
    return (
        list_store(source, "source")
        .join(list_store(target, "target"), "object_key", "full")
        .select(
            "object_key",
            action.alias("sync_action"),
            coalesce("source_size", lit(0)).alias("bytes_to_copy"),
        )
        .filter(col("sync_action").isNotNull())
    )


def snapshot_folders(
    objects_df: DataFrame, store: str = WORKING_STORE, prefix: str = OUTPUT_PREFIX
) -> DataFrame:
    """Return one row per ``<prefix><run label>_<file stem>/`` folder, with its size and completeness.

    This library's partitioned layout, ``<prefix>run_id=<run label>/source=<file stem>/``, is also supported.
    A folder is complete if it directly contains a success marker and a Parquet file.
    """
    relative_path = col("rest")
    has_marker = bool_or(relative_path == SUCCESS_MARKER)
    has_data = bool_or(
        relative_path.endswith(".parquet") & ~relative_path.contains("/")
    )
    folders_df = (
        _with_folder_columns(objects_df, store, prefix)
        .groupBy("folder")
        .agg(
            count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            (has_marker & has_data).alias("is_complete"),
        )
    )
    return _filter_snapshot_folders(folders_df).select(
        "run_label", "stem", "n_objects", "total_bytes", "is_complete"
    )


def snapshot_markers(
    objects_df: DataFrame, store: str = WORKING_STORE, prefix: str = OUTPUT_PREFIX
) -> DataFrame:
    """Return the success marker's ``object_key`` for each folder in :func:`snapshot_folders` that has one."""
    markers_df = _with_folder_columns(objects_df, store, prefix).filter(
        col("rest") == SUCCESS_MARKER
    )
    return _filter_snapshot_folders(markers_df).select(
        "run_label", "stem", "object_key"
    )


def _with_folder_columns(objects_df: DataFrame, store: str, prefix: str) -> DataFrame:
    """Split each object key into its ``folder`` under the prefix and the path relative to that folder (``rest``)."""
    path = col("path")
    folder = substring_index(path, "/", 1)
    return (
        _filter_by_prefix(objects_df, store, prefix)
        .withColumn("path", substr("object_key", lit(len(prefix) + 1)))
        .withColumn(
            "path",
            when(
                path.rlike(RUN_PARTITION_PATTERN), _flatten_snapshot_path(path)
            ).otherwise(path),
        )
        .filter(path.contains("/"))
        .withColumns({"folder": folder, "rest": substr(path, length(folder) + 2)})
    )


def _filter_snapshot_folders(df: DataFrame) -> DataFrame:
    run_label, stem = (
        regexp_extract("folder", "(?s)^([^_]+)_(.+)", group) for group in (1, 2)
    )
    return df.withColumns({"run_label": run_label, "stem": stem}).filter(
        col("run_label") != ""
    )


def _flatten_snapshot_path(path: Column) -> Column:
    """Rewrite a partitioned run path as ``<run label>_<file stem>/...``, or return null for non-snapshot paths."""
    label, stem, suffix = (
        regexp_extract(path, f"(?s){RUN_PARTITION_PATTERN}source=([^/]+)(/.*)", group)
        for group in (1, 2, 3)
    )
    return when(stem != "", concat(label, lit("_"), decode_file_name(stem), suffix))


def run_completeness(folders_df: DataFrame, stems_df: DataFrame) -> DataFrame:
    """Count the expected file stems that are complete, incomplete or missing for each run in :func:`snapshot_folders`."""
    expected_df = prepare_lookup(
        stems_df.select("stem", lit(True).alias("is_expected")).distinct()
    )
    n_expected = expected_df.count()
    return (
        folders_df.join(expected_df, "stem", "left")
        .groupBy("run_label")
        .agg(
            count_if(col("is_expected") & col("is_complete")).alias("n_complete"),
            count_if(col("is_expected") & ~col("is_complete")).alias("n_incomplete"),
            (n_expected - count("is_expected")).alias("n_missing"),
        )
        .withColumn("is_complete", col("n_complete") == n_expected)
    )


def superseded_folders(folders_df: DataFrame) -> DataFrame:
    """Return the :func:`snapshot_folders` superseded by a later complete snapshot of the same file."""
    folders_df = checkpoint(folders_df)
    latest_df = (
        folders_df.filter("is_complete")
        .groupBy("stem")
        .agg(F.max("run_label").alias("latest_label"))
    )
    return (
        folders_df.join(prepare_lookup(latest_df), "stem")
        .filter(col("run_label") < col("latest_label"))
        .select("run_label", "stem", "n_objects", "total_bytes")
    )
