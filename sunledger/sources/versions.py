"""Replace stored data atomically: write to a new folder, then commit a manifest pointing to it."""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from sunledger.sources.filesystem import StoragePath


class VersionLog:
    """A commit log of numbered JSON manifests under `path`. The latest is the current version.

    If a writer fails before committing, the previous version remains current.
    If two writers start from the same version, the second commit fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = StoragePath(spark, path)
        self._version = self._newest_version()
        self.current: dict | None = None
        if self._version:
            self.current = json.loads(self._note(self._version).read_text())

    @staticmethod
    def unused_folder() -> str:
        """Return a unique path for new data, relative to the root."""
        return f"data/{uuid4().hex}"

    def publish(self, manifest: dict) -> None:
        self._note(self._version + 1).create_text(json.dumps(manifest))
        self._version, self.current = self._version + 1, manifest

    def _note(self, version: int) -> StoragePath:
        return self.root / f"versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a long directory listing.

        This relies on version numbers having no gaps.
        """
        version, step = 0, 1
        while step:
            if self._note(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def write_once(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    origin: str | None = None,
) -> str:
    """Call `write` unless an earlier run committed, and return the output folder under `path`.

    `origin` identifies the source data. Raises `ValueError` if it has changed since the commit.
    """
    log = VersionLog(spark, path)
    if log.current is None:
        folder = log.unused_folder()
        write(f"{path}/{folder}")
        log.publish({"folder": folder, "origin": origin})
    if (stored_origin := log.current.get("origin")) != origin:
        raise ValueError(
            f"{path} was made from {stored_origin}, which has changed to {origin}"
        )
    return f"{path}/{log.current['folder']}"
