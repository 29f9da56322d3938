"""Publish run or backfill output to a second store. Publishing is resumable and idempotent.

Data objects from all datasets are copied together. Completion markers are copied afterwards, deepest first,
and only if everything in their folder was copied successfully. A published marker therefore confirms the older
copies in its folder, so a routine publish is incremental and reads only new objects.
"""

import logging
import posixpath
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    lit,
    regexp_count,
    sequence,
    size,
    substring_index,
    transform,
    when,
)

from paysift.operators.lookups import checkpoint_with_metrics
from paysift.sources.listing import list_objects
from paysift.sources.runs import RUN_REPORT
from paysift.sources.storage import SUCCESS_MARKER
from paysift.sources.stores import Store, map_batches
from paysift.sources.transfer import RANGE_BYTES, UNCHANGED, Outcomes, FileTransfer

log = logging.getLogger(__name__)

WITHHELD = "withheld"


def publish(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    range_bytes: int = RANGE_BYTES,
    trust_sizes: bool = False,
    recheck: bool = False,
) -> DataFrame:
    """Sync every object under ``source`` to ``destination``, and return each object's outcome.

    Reports, records and markers are included, so a published run counts as finished and can be audited independently.
    The source and other runs at the destination are not modified.

    Objects that are already published are not rewritten. In a finished dataset they are compared again only if a
    size or timestamp shows that the source or the copy has since been modified; ``recheck`` compares them all,
    which also detects silent corruption. With ``trust_sizes``, any copy of matching size is accepted.

    If an object fails, :class:`~paysift.sources.transfer.TransferError` is raised after all others are processed,
    and the datasets and runs that contain it are not marked as finished.
    """
    return Publisher(spark, source, destination, range_bytes, trust_sizes).run(recheck)


class Publisher(FileTransfer):
    """Implements the copy and commit phases of :func:`publish`."""

    def run(self, recheck: bool = False) -> DataFrame:
        markers = self.listing.files.filter(_is_marker()).withColumn(
            "depth", size(_ancestor_folders())
        )
        data_files_df = self.listing.files.filter(~_is_marker())
        outcomes = (
            self.copy(data_files_df)
            if recheck or self.is_new_destination
            else self._copy_unless_vouched_for(data_files_df)
        )
        for depth in sorted(markers.agg(collect_set("depth")).first()[0], reverse=True):
            outcomes = outcomes.together_with(
                self.commit(markers.filter(col("depth") == depth), outcomes)
            )
        log.info(
            "Published %d objects to %s; %d failed",
            self.listing.n_files,
            self.destination,
            outcomes.n_failed,
        )
        return outcomes.checked()

    def commit(self, markers: DataFrame, prior_outcomes: Outcomes) -> Outcomes:
        """Copy the markers of folders with no failures, and withdraw the published markers of the other folders."""
        if not prior_outcomes.n_failed:
            return self._copy_markers(markers)
        failures_df = prior_outcomes.files.filter(col("error").isNotNull())
        failed_folders_df = failures_df.select(
            explode(_ancestor_folders()).alias("folder")
        ).distinct()
        markers = markers.withColumn("folder", element_at(_ancestor_folders(), -1))
        withdraw = partial(_withdraw_markers, target=self.target)
        schema = prior_outcomes.files.schema.toDDL()
        withheld_df = map_batches(
            self.listing.spread(markers.join(failed_folders_df, "folder", "left_semi")),
            withdraw,
            schema,
        )
        withheld_df, metrics = checkpoint_with_metrics(withheld_df, n=count("*"))
        copy_outcomes = self._copy_markers(
            markers.join(failed_folders_df, "folder", "left_anti")
        )
        return copy_outcomes.together_with(Outcomes(withheld_df, metrics["n"]))

    def _copy_unless_vouched_for(self, files_df: DataFrame) -> Outcomes:
        """Copy files, skipping those that the source and destination listings show to be committed and unchanged.

        Equal timestamps do not establish write order, so those objects are still compared.
        """
        target_df = list_objects(self.spark, self.destination).files
        target_df = target_df.withColumn("folder", element_at(_ancestor_folders(), -1))
        commit_times_df = (
            target_df.filter(_is_marker())
            .groupBy("folder")
            .agg(F.min("modified_at").alias("finished_at"))
        )
        copies_df = target_df.withColumnRenamed("modified_at", "copied_at").join(
            commit_times_df, "folder"
        )
        timestamps_in_order = (col("modified_at") < col("copied_at")) & (
            col("copied_at") < col("finished_at")
        )
        is_unchanged = coalesce(timestamps_in_order, lit(False))
        joined_df, metrics = checkpoint_with_metrics(
            files_df.join(copies_df, ["path", "size_bytes"], "left"),
            open_bytes=F.sum(when(~is_unchanged, col("size_bytes"))),
        )
        status = lit(UNCHANGED).alias("status")
        null_error = lit(None).cast("string").alias("error")
        skipped_outcomes = Outcomes(
            joined_df.filter(is_unchanged).select(
                "path", "size_bytes", status, null_error
            ),
            n_failed=0,
        )
        return self.copy(
            joined_df.filter(~is_unchanged), metrics["open_bytes"] or 0
        ).together_with(skipped_outcomes)

    def _copy_markers(self, markers: DataFrame) -> Outcomes:
        return self.copy(markers, total_bytes=0, prepare=_remove_stale_files)


def _is_marker() -> Column:
    return substring_index("path", "/", -1).isin(SUCCESS_MARKER, RUN_REPORT)


def _ancestor_folders() -> Column:
    """Return a path's ancestor folders, from the root (the empty string) to its parent."""
    depths = sequence(lit(0), regexp_count("path", lit("/")))
    return transform(
        depths,
        lambda depth: call_function("substring_index", col("path"), lit("/"), depth),
    )


def _remove_stale_files(source: Store, target: Store, marker: str) -> None:
    """Move aside published Parquet files that are no longer in the source dataset.

    A dataset published while incomplete may since have been rewritten with different file names.
    """
    folder = posixpath.dirname(marker)
    if source_files := _list_parquet_files(source, folder):
        for name in _list_parquet_files(target, folder) - source_files:
            target.set_aside(posixpath.join(folder, name))


def _list_parquet_files(store: Store, folder: str) -> set[str]:
    return {
        entry.base_name
        for entry in store.entries(folder)
        if entry.is_file and entry.extension == "parquet"
    }


def _withdraw_markers(markers: list[dict], target: Store) -> Iterator[tuple]:
    for marker in markers:
        target.set_aside(marker["path"])
        yield marker["path"], marker[
            "size_bytes"
        ], WITHHELD, "Something in its folder did not arrive"
