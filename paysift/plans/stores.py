"""Maintenance and audit queries for the snapshots and files written by cleaning runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysift.operators import snapshots, store_audit
from paysift.plans.definitions import CLEAN_COLUMNS_SQL
from paysift.sources.scratch import new_scratch_path
from paysift.sources.tables import read_table, write_table
from paysift.sources.text import extract_file_stem

_FOLDERS = """
folders AS (
  SELECT run_label, stem, count(*) AS n_objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
         bool_or(rest = '_SUCCESS') AND bool_or(ends_with(rest, '.parquet') AND NOT contains(rest, '/')) AS is_complete
  FROM (SELECT size_bytes, split_part(object_key, '/', 2) AS folder, split_part(folder, '_', 1) AS run_label,
               folder[length(run_label) + 2:] AS stem, object_key[length('processed_data/' || folder) + 2:] AS rest
        FROM store_objects
        WHERE store_name = 'cluster' AND starts_with(object_key, 'processed_data/')
          AND length(string_split(object_key, '/')) > 2)
  WHERE run_label <> '' AND stem <> '' GROUP BY ALL)
"""


def current_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest snapshot of each file to a single Parquet table and read it back."""
    latest_df = snapshots.current_snapshots(read_table(spark, data_dir, "tx_snapshots"))
    return write_table(latest_df, new_scratch_path(spark, "current"))


CURRENT_CLEAN_TABLE_SQL = "SELECT * FROM tx_snapshots QUALIFY run_time = max(run_time) OVER (PARTITION BY source_file)"


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows between consecutive snapshots of each file."""
    return snapshots.snapshot_changes(read_table(spark, data_dir, "tx_snapshots"))


SNAPSHOT_CHANGES_SQL = f"""
WITH runs AS (
  SELECT source_file, run_time, count(*) AS n, lag(run_time) OVER by_time AS previous_run,
         lag(count(*), 1, 0) OVER by_time AS n_before
  FROM tx_snapshots GROUP BY source_file, run_time WINDOW by_time AS (PARTITION BY source_file ORDER BY run_time)),
same AS (
  SELECT source_file, run_time, count(*) AS n
  FROM (SELECT source_file, run_time, {CLEAN_COLUMNS_SQL} FROM tx_snapshots
        INTERSECT ALL
        SELECT r.source_file, r.run_time, {CLEAN_COLUMNS_SQL}
        FROM runs r JOIN tx_snapshots s ON s.source_file = r.source_file AND s.run_time = r.previous_run)
  GROUP BY ALL)
SELECT source_file, run_time, previous_run, coalesce(same.n, 0) AS n_same, runs.n - n_same AS n_added,
       n_before - n_same AS n_removed
FROM runs LEFT JOIN same USING (source_file, run_time)
"""


def list_store_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects in the output folder with their base names, as input for a transfer."""
    return store_audit.list_folder(read_table(spark, data_dir, "store_objects"))


LIST_STORE_FOLDER_SQL = """
SELECT object_key, string_split(object_key, '/')[-1] AS file_name, size_bytes,
       count(*) OVER (PARTITION BY file_name) AS n_same_name
FROM store_objects
WHERE store_name = 'cluster' AND starts_with(object_key, 'processed_data/') AND NOT ends_with(object_key, '/')
"""


def publish_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sync plan for published objects that are missing, orphaned, or differ in size or checksum."""
    return store_audit.sync_plan(read_table(spark, data_dir, "store_objects"))


PUBLISH_SYNC_PLAN_SQL = """
WITH files AS (
  SELECT * FROM store_objects
  WHERE starts_with(object_key, 'processed_data/') AND NOT ends_with(object_key, '/')
    AND NOT contains(object_key, '/_temporary/'))
SELECT object_key,
       CASE WHEN p.store_name IS NULL THEN 'copy' WHEN c.store_name IS NULL THEN 'orphan'
            WHEN c.size_bytes <> p.size_bytes OR c.checksum <> p.checksum THEN 'recopy' END AS sync_action,
       coalesce(c.size_bytes, 0) AS bytes_to_copy
FROM (SELECT * FROM files WHERE store_name = 'cluster') c
FULL JOIN (SELECT * FROM files WHERE store_name = 'published') p USING (object_key)
WHERE sync_action IS NOT NULL
"""


def run_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run wrote a complete snapshot for every file in ``tx_files``."""
    stems_df = read_table(spark, data_dir, "tx_files").select(
        extract_file_stem(col("file_name")).alias("stem")
    )
    folders_df = store_audit.snapshot_folders(
        read_table(spark, data_dir, "store_objects")
    )
    return store_audit.run_completeness(folders_df, stems_df)


RUN_COMPLETENESS_AUDIT_SQL = f"""
WITH {_FOLDERS}
SELECT *, n_incomplete + n_missing = 0 AS is_complete
FROM (SELECT run_label, count(file_name) FILTER (is_complete) AS n_complete,
             count(file_name) FILTER (NOT is_complete) AS n_incomplete,
             (SELECT count(*) FROM tx_files) - count(file_name) AS n_missing
      FROM folders LEFT JOIN tx_files ON file_name = stem || '.txt' GROUP BY run_label)
"""


def superseded_snapshot_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot folders superseded by a later complete snapshot, with their sizes."""
    return store_audit.superseded_folders(
        store_audit.snapshot_folders(read_table(spark, data_dir, "store_objects"))
    )


SUPERSEDED_SNAPSHOT_FOLDERS_SQL = f"""
WITH {_FOLDERS}
SELECT run_label, stem, n_objects, total_bytes FROM folders f
WHERE EXISTS (SELECT 1 FROM folders later
              WHERE later.is_complete AND later.stem = f.stem AND later.run_label > f.run_label)
"""
