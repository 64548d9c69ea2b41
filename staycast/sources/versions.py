"""Versioned job outputs that are published atomically.

Each run writes to a new numbered folder (``v00000001`` and so on) and creates a completion marker as its last step.
Readers use the latest complete version, so an interrupted run leaves the previous output readable
and each version is a consistent snapshot. Nothing is overwritten or deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from staycast.runtime import shared_folder
from staycast.sources import files

_VERSION_DIGITS = 8
_STARTED = "_STARTED"
_COMPLETE = "_COMPLETE"


def version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:0{_VERSION_DIGITS}d}"


def version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


@dataclass(frozen=True)
class VersionedOutput:
    """Lists and publishes the versions of one output folder."""

    spark: SparkSession
    root: str

    def newest_first(self) -> Iterator[str]:
        """Return the folders of all complete versions, newest first."""
        return (folder for folder in self._begun() if self._is_complete(folder))

    def latest(self) -> str | None:
        return next(self.newest_first(), None)

    @contextmanager
    def publish(self, resume: bool = False) -> Iterator[str]:
        """Yield the folder of the next version and mark it complete if the block succeeds.

        With ``resume``, reuse the latest version if it is incomplete.
        """
        latest_folder = next(self._begun(), None)
        if resume and latest_folder and not self._is_complete(latest_folder):
            folder = latest_folder
        else:
            folder = version_folder(
                self.root, version_number(latest_folder) + 1 if latest_folder else 1
            )
            files.create_marker(self.spark, f"{folder}/{_STARTED}")
        yield folder
        files.create_marker(self.spark, f"{folder}/{_COMPLETE}")

    def _begun(self) -> Iterator[str]:
        names = files.list_names_descending(
            self.spark, self.root, "v" + "[0-9]" * _VERSION_DIGITS
        )
        return (f"{self.root}/{name}" for name in names)

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/{_COMPLETE}")


def resolve_job_output(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> VersionedOutput:
    """Return the job's output at ``out_dir``, defaulting to a unique path under the shared folder."""
    return VersionedOutput(
        spark,
        (
            out_dir.rstrip("/")
            if out_dir
            else f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
        ),
    )


def resolve_read_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version under ``folder``, or ``folder`` itself if there is none."""
    return VersionedOutput(spark, folder.rstrip("/")).latest() or folder
