"""Test helpers for inspecting job output and injecting failures."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paysift.jobs.publishing import Publisher
from paysift.sources.storage import Storage


def get_modification_times(folder: str | Path) -> dict[str, int]:
    """Return the modification time in nanoseconds of every file under ``folder``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_tree(folder: str | Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def write_tree(folder: Path, files: Mapping[str, bytes]) -> Path:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def count_tasks_per_job(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Return the task count of the largest stage in each Spark job triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages_per_job = [
        map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    return [
        max((stage.numTasks for stage in stages if stage), default=0)
        for stages in stages_per_job
    ]


@contextmanager
def stop_before_commit(number: int = 1, within: str = "") -> Iterator[None]:
    """Inject and expect a failure on the ``number``-th ``Storage.create_file`` call whose path contains ``within``."""
    create_file = Storage.create_file
    matched_paths = []

    def create_or_fail(storage: Storage, path: str, content) -> None:
        if within in str(path):
            matched_paths.append(path)
            if len(matched_paths) == number:
                raise RuntimeError("stopped on purpose")
        create_file(storage, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Storage, "create_file", create_or_fail)
        yield


@contextmanager
def stop_before_publishing(within: str) -> Iterator[None]:
    """Inject and expect a publish failure after copying all markers except those whose path contains ``within``."""
    commit = Publisher.commit

    def commit_and_fail(publisher: Publisher, markers, progress) -> None:
        commit(publisher, markers.filter(~markers["path"].contains(within)), progress)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(Publisher, "commit", commit_and_fail)
        yield
