"""Fault injection helpers that crash a job or fail a task at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetlake.filesystem import FileSystem


class SimulatedCrash(Exception):
    """Raised to simulate losing the driver during a job."""


@contextmanager
def stop_at_move(into: str = "", after: int = 0) -> Iterator[None]:
    """Allow the first ``after`` renames to paths containing ``into``, and fail all later ones."""
    original_move = FileSystem.move
    move_counter = count()

    def move_or_crash(fs: FileSystem, source: str, target: str) -> None:
        if into in target and next(move_counter) >= after:
            raise SimulatedCrash(target)
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", move_or_crash):
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)
