"""Fault injection that crashes a job just before it commits its output."""

from contextlib import AbstractContextManager
from unittest import mock

from shelfcast.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def crash_before_publishing(version_suffix: str) -> AbstractContextManager:
    """Crash after a version's data is written but before its ``_COMPLETE`` marker is created.

    Only versions whose path ends with ``version_suffix`` are affected.
    """
    create_file = files.create_file

    def create_file_or_crash(spark, path, text=""):
        if path.endswith(f"{version_suffix}/_COMPLETE"):
            raise SimulatedCrash
        create_file(spark, path, text)

    return mock.patch.object(files, "create_file", create_file_or_crash)
