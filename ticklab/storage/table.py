"""A partitioned Parquet table with atomic commits.

Spark's dynamic partition overwrite deletes a partition before it moves the new one in, and cannot
record progress together with the data. Here each update writes new files alongside the old ones and
then publishes a small manifest that lists the current folders of every partition. A job that fails
before publishing leaves the table unchanged. Concurrent writers are not supported.
"""

import copy
import itertools
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklab.storage import files

log = logging.getLogger(__name__)

Combine = Callable[[DataFrame], DataFrame]
"""A merge function that reduces the union of existing and changed rows to one row per key."""

_Commits = dict[str, list[str]]

# Up to this many partitions, each task may write a file to each; above it, rebalance rows first.
_SMALL_PARTITION_COUNT = 16

_TIER_SEPARATOR = "-tier"


def _parse_tier(commit: str) -> int:
    return int(commit.partition(_TIER_SEPARATOR)[2] or 0)


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    parameters: str = ""
    commits_by_partition: _Commits = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """The latest version of the table at ``path``, partitioned by a date or integer column.

    ``parameters`` are the numbers and dataclasses used to compute its rows. Opening the table with
    different ones raises ``ValueError``, since new rows would be incompatible with existing rows.
    Each file is sorted by ``sort_by``, so that a filter on that column skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        sort_by: str | None = None,
        **parameters: Any,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition, self._sort_by = partition, sort_by
        self._written: set[str] = set()
        self._parameters = json.dumps(parameters, default=asdict, sort_keys=True)
        self._manifest = self._load_manifest(self._latest_version())
        if self.version and self._manifest.parameters != self._parameters:
            raise ValueError(
                f"{path} was built with other parameters: {self._manifest.parameters}"
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest.version

    @property
    def notes(self) -> Mapping[str, Any]:
        """Writer progress metadata, committed atomically with the data."""
        return self._manifest.notes

    @property
    def changed_in(self) -> Mapping[str, int]:
        """The last version that changed each partition's rows, including now-empty partitions."""
        return self._manifest.changed_in

    def as_of(self, version: int) -> "StoredTable":
        """Return a snapshot of the table at ``version``, for reading only."""
        snapshot = copy.copy(self)
        snapshot._manifest = self._load_manifest(version)
        return snapshot

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, scanning only ``partitions`` if given."""
        return self._read(self.folders(partitions))

    def commit(
        self,
        rows: DataFrame,
        replace: Iterable[object] = (),
        n_appended: int = 0,
        **notes: Any,
    ) -> None:
        """Atomically truncate the ``replace`` partitions, append ``rows`` and update ``notes``.

        ``n_appended`` is the number of additional partitions written to, if known. A note that
        depends on metrics observed during the write can be a callable, evaluated after the write.
        """
        replaced = self._commits(replace)
        self._write(rows, replaced, len(replaced) + n_appended, 0, notes)

    def partition_names(self) -> Column:
        """Return an aggregate that collects the distinct partition values as strings."""
        return F.collect_set(self.partition).cast("array<string>")

    def upsert(
        self,
        changes: DataFrame,
        combine: Combine,
        affected_partitions: Collection[object] | None = None,
        **notes: Any,
    ) -> None:
        """Merge ``changes`` into the table by rewriting the affected partitions.

        ``changes`` is read twice unless ``affected_partitions`` is given, which must list them all.
        """
        if affected_partitions is None:
            (affected_partitions,) = changes.agg(self.partition_names()).first()
        unioned = self.read(affected_partitions).unionByName(
            changes.selectExpr(*self.schema.names)
        )
        self.commit(combine(unioned), affected_partitions, **notes)

    def compact(self, combine: Combine | None = None, max_folders: int = 15) -> None:
        """Compact each partition that has more than ``max_folders`` folders in one tier.

        Appends are tier 0, and compacting a tier produces one folder in the next. A row is
        therefore rewritten once per tier, so write amplification is logarithmic.
        """
        for tier in itertools.count():
            to_compact = {
                value: in_tier
                for value, names in self._commits().items()
                if len(in_tier := [name for name in names if _parse_tier(name) == tier])
                > max_folders
            }
            if not to_compact:
                return
            rows = self._read(self._folders(to_compact))
            self._write(combine(rows) if combine else rows, to_compact, 0, tier + 1, {})

    def folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """List the current Parquet folders of ``partitions``, or of all partitions by default."""
        return self._folders(self._commits(partitions))

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """List folders and manifests that no retained version references, for a retention job."""
        folders = {
            f"{self.path}/data/{commit}/{partition}"
            for commit in files.child_names(self.spark, f"{self.path}/data")
            for partition in files.child_names(self.spark, f"{self.path}/data/{commit}")
        }
        names = files.child_names(self.spark, f"{self.path}/manifests")
        manifests = {f"{self.path}/manifests/{name}" for name in names}
        return sorted((folders | manifests) - self._in_use(keep_versions))

    def expire(self, keep_versions: int) -> None:
        """Delete ``superseded`` files, but only those written by this instance."""
        for path in self._written - self._in_use(keep_versions):
            files.remove(self.spark, path)
            self._written.remove(path)

    def _in_use(self, keep_versions: int) -> set[str]:
        used = set()
        for version in range(self.version, 0, -1)[: max(keep_versions, 1)]:
            if files.exists(self.spark, manifest := self._manifest_path(version)):
                folders = self.as_of(version).folders()
                used |= {
                    manifest,
                    *folders,
                    *(folder.rpartition("/")[0] for folder in folders),
                }
        return used

    def _commits(self, partitions: Iterable[object] | None = None) -> _Commits:
        commits = self._manifest.commits_by_partition
        values = commits if partitions is None else map(str, partitions)
        return {value: commits.get(value, []) for value in values}

    def _folders(self, commits: _Commits) -> list[str]:
        return [
            f"{self.path}/data/commit={commit}/{self.partition}={value}"
            for value in sorted(commits)
            for commit in commits[value]
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).select(*self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        dropped: _Commits,
        n_partitions: int,
        tier: int,
        notes: dict,
    ) -> None:
        version = self.version + 1
        commit = f"v{version}-{uuid.uuid4().hex[:12]}{_TIER_SEPARATOR}{tier}"
        folder = f"{self.path}/data/commit={commit}"
        rows = rows.select(*self.schema.names)
        if not 0 < n_partitions <= _SMALL_PARTITION_COUNT:
            rows = rows.hint("rebalance", self.partition)
        if self._sort_by:
            rows = rows.sortWithinPartitions(self.partition, self._sort_by)
        rows.write.partitionBy(self.partition).parquet(folder)

        names = files.child_names(self.spark, folder)
        added = {name.removeprefix(f"{self.partition}="): [commit] for name in names}
        commits = {
            value: retained
            for value, existing in self._commits().items()
            if (
                retained := [
                    name for name in existing if name not in dropped.get(value, ())
                ]
            )
        }
        commits |= {value: [*commits.get(value, []), commit] for value in added}
        changed = dict.fromkeys(
            [] if tier else [*added, *filter(dropped.get, dropped)], version
        )
        notes = {
            name: note() if callable(note) else note for name, note in notes.items()
        }
        notes, changed_in = {**self.notes, **notes}, {**self.changed_in, **changed}
        self._publish(_Manifest(version, self._parameters, commits, notes, changed_in))
        self._written |= {folder, *self._folders(added), self._manifest_path(version)}

    def _publish(self, manifest: _Manifest) -> None:
        temp_path = f"{self.path}/manifests/_{uuid.uuid4().hex}.json"
        files.write_line(self.spark, temp_path, json.dumps(asdict(manifest)))
        files.publish(self.spark, temp_path, self._manifest_path(manifest.version))
        files.write_line(
            self.spark, f"{self.path}/manifests/_latest", str(manifest.version)
        )
        self._manifest = manifest
        log.info("committed version %d of %s", self.version, self.path)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Scan forward from the version hint; list the manifests only if the hint is unusable."""
        path = f"{self.path}/manifests/_latest"
        hint = (
            files.read_first_line(self.spark, path)
            if files.exists(self.spark, path)
            else ""
        )
        version = int(hint or 0)
        if not files.exists(self.spark, self._manifest_path(version)):
            names = files.child_names(self.spark, f"{self.path}/manifests")
            return int(names[-1].removesuffix(".json")) if names else 0
        while files.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        return version

    def _load_manifest(self, version: int) -> _Manifest:
        if not version:
            return _Manifest()
        line = files.read_first_line(self.spark, self._manifest_path(version))
        return _Manifest(**json.loads(line))
