"""Atomic replacement of versioned outputs.

New data is written to a unique subdirectory and becomes current once a numbered manifest pointing
to it is committed to ``_versions``. If a job fails before the commit, the previous version stays
current, and a write never removes files that readers are using. Cleanup of superseded
subdirectories is left to the storage retention policy. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from oddsmith.sources.files import HadoopDirectory


class VersionedOutput:
    """Tracks the committed versions of the output at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._notes = HadoopDirectory(spark, f"{path}/_versions")

    def current(self) -> dict[str, Any] | None:
        """Return the latest manifest, or None if nothing has been committed."""

        def is_missing(version: int) -> bool:
            return not self._notes.exists(_manifest_filename(version))

        # Streams commit many versions. They are contiguous, so exponential search needs few probes.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            json.loads(self._notes.read_text(_manifest_filename(latest_version)))
            if latest_version
            else None
        )

    def commit(self, previous: dict[str, Any] | None, **content: Any) -> None:
        """Commit the version after ``previous``; fail if another writer already committed it."""
        version = previous["version"] + 1 if previous else 1
        manifest_json = json.dumps({"version": version, **content}, allow_nan=False)
        self._notes.create_text(_manifest_filename(version), manifest_json)

    def current_folder(self) -> str:
        """Return the most recently published directory."""
        manifest = self.current()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return f"{self.path}/{manifest['folder']}"

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new directory path and commit it if the block exits without an error."""
        previous = self.current()
        dir_name = unique_dir_name()
        yield f"{self.path}/{dir_name}"
        self.commit(previous, folder=dir_name)


def _manifest_filename(version: int) -> str:
    return f"{version:010d}.json"


def unique_dir_name() -> str:
    """Return a subdirectory name that cannot collide with an earlier write attempt."""
    return f"data-{uuid.uuid4().hex}"


def write_json(spark: SparkSession, folder: str, filename: str, content: Any) -> None:
    """Write a small JSON document. NaN is rejected because it is not valid JSON."""
    HadoopDirectory(spark, folder).create_text(
        filename, json.dumps(content, indent=2, allow_nan=False)
    )


def read_document(spark: SparkSession, folder: str, filename: str) -> Any:
    """Read a small JSON document."""
    return json.loads(HadoopDirectory(spark, folder).read_text(filename))
