"""Crash-safe replacement of a directory or selected subdirectories.

New files are written to ``<parent>/_versions/<name>/staging`` and renamed into place once they
are complete. The renames are journaled first, so the next run completes an interrupted swap.
Nothing is deleted: replaced directories stay under ``_versions/<name>/<time>/old`` for rollback.
Only one job may write to a target at a time.
"""

import json
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from fleetlake.filesystem import FileSystem, join_path


class Staging:
    """The staging area for one target directory."""

    def __init__(self, spark: SparkSession, target: str):
        self.store = FileSystem(spark, target)
        self.target = self.store.qualified(target)
        parent, _, name = self.target.rpartition("/")
        self.versions = join_path(parent, "_versions", name)
        self._area = join_path(self.versions, "staging")
        self._journal = join_path(self._area, "swap.json")
        self.folder = join_path(self._area, "new")

    @classmethod
    def begin(cls, spark: SparkSession, target: str) -> "Staging":
        """Return an empty staging area. Write to its ``folder``, then call ``commit``."""
        staging = cls(spark, target)
        staging.settle()
        return staging

    def commit(self, subdirs: Mapping[str, str] | None = None) -> None:
        """Replace the whole target, or only ``subdirs``, a map of staged to target subdirectory."""
        if subdirs is None and not self.store.exists(self.target):
            self.store.move(self.folder, self.target)
            return
        self.store.write_text(
            self._journal, json.dumps({"": ""} if subdirs is None else subdirs)
        )
        self.settle()

    def settle(self) -> None:
        """Complete any journaled swap and archive the remaining contents of the staging area."""
        if not self.store.exists(self._area):
            return
        is_committed = self.store.exists(self._journal)
        if is_committed:
            for staged_subdir, target_subdir in json.loads(
                self.store.read_text(self._journal)
            ).items():
                self._swap(staged_subdir, target_subdir)
        if is_committed or self.store.exists(self.folder):
            self.store.move(self._area, self.new_version())

    def new_version(self) -> str:
        """Return a unique archive path for replaced data. Version names sort chronologically."""
        version_name = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        return join_path(self.versions, version_name)

    def _swap(self, staged_subdir: str, target_subdir: str) -> None:
        staged_path = join_path(self.folder, staged_subdir)
        target_path = join_path(self.target, target_subdir)
        if not self.store.exists(staged_path):
            return
        if self.store.exists(target_path):
            self.store.move(target_path, join_path(self._area, "old", target_subdir))
        self.store.move(staged_path, target_path)


def is_published(spark: SparkSession, target: str) -> bool:
    """Complete any interrupted swap, then return whether the target exists."""
    staging = Staging.begin(spark, target)
    return staging.store.exists(staging.target)
