"""Versioned job outputs with atomic commits.

Each run writes a new numbered folder and adds a completion marker as its last step. Readers use
the latest complete version, so partial writes are never visible and reruns never duplicate data.
Nothing is deleted: retention of superseded versions is left to the storage owner.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfcast.sources import files
from shelfcast.sources.scratch import new_scratch_path

_VERSION_PATTERN = re.compile(r"v([0-9]+)")
_CLAIMED_MARKER = "_CLAIMED"
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Output:
    """A versioned output folder that supports one writer at a time."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_job(cls, spark: SparkSession, output_dir: str | None, name: str) -> "Output":
        """Return the output ``name`` under ``output_dir``, defaulting to a new scratch folder."""
        return cls(
            spark,
            f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name),
        )

    def versions(self) -> Iterator[str]:
        """Iterate over the paths of complete versions, newest first."""
        paths = map(self._path, sorted(self._numbers(), reverse=True))
        return (
            path
            for path in paths
            if files.exists(self.spark, f"{path}/{_COMPLETE_MARKER}")
        )

    def exists(self) -> bool:
        """Return whether a complete version exists."""
        return any(self.versions())

    def current(self, description: str = "complete output") -> str:
        """Return the path of the latest complete version."""
        for path in self.versions():
            return path
        raise FileNotFoundError(
            f"Found no {description} in {self.folder}. Run the job that saves it first."
        )

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version folder and commit it if the block exits without an error."""
        path = self._path(max(self._numbers(), default=0) + 1)
        files.create_file(self.spark, f"{path}/{_CLAIMED_MARKER}")
        yield path
        files.create_file(self.spark, f"{path}/{_COMPLETE_MARKER}")

    def _numbers(self) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return [int(match[1]) for match in matches if match]

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"
