"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from ticklab.llm import ragged
from ticklab.storage import files
from ticklab.storage.scratch import scratch_path

SPILL_DIR = "spark.ticklab.spillDir"
"""Session config key for the array spill directory, which must be mounted on every executor."""


def resolve_spill_dir(spark: SparkSession) -> str | None:
    """Return the configured ``SPILL_DIR``, or create one under the shared checkpoint directory.

    Returns None if ``SPILL_DIR`` is unset and the checkpoint directory is not on a mounted
    filesystem, since files in an object store cannot be memory-mapped.
    """
    if configured_dir := spark.conf.get(SPILL_DIR, None):
        return configured_dir
    path = scratch_path(spark, "spill")
    if files.resolve_hadoop_path(spark, path)[0].getScheme() != "file":
        return None
    files.make_folder(spark, path)
    return files.absolute_path(spark, path)


@dataclass(frozen=True)
class Workspace:
    """A task's block size and its spill directory for arrays larger than ``resident_bytes``.

    Spill files are anonymous and are deleted when their arrays are released. They are private to
    the task, so a retry after executor loss does not depend on the previous attempt.
    """

    folder: str | None
    resident_bytes: int = 32 << 20
    block_rows: int = 1 << 17

    def zeros(self, dtype: type, *shape: int) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it is large and ``folder`` is set."""
        num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
        if self.folder is None or num_bytes <= self.resident_bytes:
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as spill_file:
            return np.asarray(np.memmap(spill_file, dtype, "w+", shape=shape))

    def blocks(self, size: int, start: int = 0) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each block of rows in ``[start, size)``."""
        for low in range(start, size, self.block_rows):
            yield low, min(low + self.block_rows, size)


class GrowingArray:
    """A dynamically resized array allocated in a workspace."""

    def __init__(self, workspace: Workspace, dtype: type) -> None:
        self._workspace = workspace
        self._room = np.zeros(0, dtype)
        self.values = self._room

    def extend(self, items: np.ndarray) -> None:
        """Append ``items`` to ``values``, growing the buffer if needed."""
        old_size = len(self.values)
        new_size = len(self.values) + len(items)
        if new_size > len(self._room):
            self._room = self._workspace.zeros(self._room.dtype, 2 * new_size)
            self._room[:old_size] = self.values
        self._room[old_size:new_size] = items
        self.values = self._room[:new_size]


class BucketQueue:
    """A monotone priority queue of integer tuples, whose first field is the priority.

    Priorities are grouped into FIFO buckets. Each bucket is a contiguous region of a single array
    and is written and read strictly in order, which keeps disk I/O sequential.
    """

    def __init__(
        self, rows: np.ndarray, boundaries: np.ndarray, starts: np.ndarray
    ) -> None:
        """Start bucket ``i`` at priority ``boundaries[i]`` and offset ``starts[i]`` in ``rows``."""
        self._rows, self._borders = rows, boundaries
        self._heads = starts.copy()
        self._tails = starts.copy()

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must be sorted by ascending or descending priority."""
        bucket_ids = np.searchsorted(self._borders, tuples[:, 0], "right") - 1
        bounds = ragged.run_offsets(bucket_ids)
        buckets = bucket_ids[bounds[:-1]]
        counts = np.diff(bounds)
        for tail, low, count in zip(
            self._tails[buckets].tolist(), bounds.tolist(), counts.tolist()
        ):
            self._rows[tail : tail + count] = tuples[low : low + count]
        self._tails[buckets] += counts

    def pop(self, bucket: int, limit: int | None = None) -> np.ndarray:
        """Remove and return the oldest tuples in a bucket."""
        tuples = self._rows[self._heads[bucket] : self._tails[bucket]][:limit].copy()
        self._heads[bucket] += len(tuples)
        return tuples
