"""An append-only commit log for publishing results atomically.

A writer writes its data to a new directory, then commits a versioned JSON entry that references
it. Readers use the latest entry. An interrupted writer leaves only an orphaned directory, and
nothing is ever overwritten.
"""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from hazemill.sources import files


class CommitLog:
    """A snapshot of the log in `root/_commits`, as of this instance's creation or last publish."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._files = files.FileSystemClient(spark, root)
        self.version = self._highest_version()
        self.entry: dict | None = None
        if self.version:
            self.entry = json.loads(
                self._files.read_text(self._entry_path(self.version))
            )

    def new_folder(self) -> files.OwnFolder:
        """Allocate a unique data directory for the next version."""
        return self._files.new_folder(self.root, f"v{self.version + 1}")

    def publish(self, entry: dict) -> None:
        """Commit `entry` as the next version. Raises `FileExistsError` on a write conflict."""
        self._files.create_text(
            self._entry_path(self.version + 1), json.dumps(entry, indent=1)
        )
        self.version += 1
        self.entry = entry

    def _entry_path(self, version: int) -> str:
        return files.join(self.root, "_commits", f"{version:010d}.json")

    def _highest_version(self) -> int:
        """Find the latest version by exponential search, or return 0 if the log is empty.

        Versions are contiguous from 1, so there is no need to list a potentially long history.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._entry_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
