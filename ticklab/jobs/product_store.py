"""Incremental maintenance of a stored matrix and its product with a fixed matrix.

Each table has a write-once base layer ordered by row index and a change layer that updates are
appended to, so the amount written is proportional to the size of the update.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.matrix.cells import latest_values
from ticklab.matrix.product import multiply
from ticklab.operators.skew import balanced_join
from ticklab.storage.lookup import build_pushdown_filter
from ticklab.storage.scratch import Sized, scratch_scope, stage
from ticklab.storage.table import StoredTable

_BASE, _CHANGES = 0, 1


class _MatrixEntryTable:
    """Base class for tables of matrix entries, organised by row index ``i``."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.table = StoredTable(
            spark, path, f"i bigint, {columns}, layer int", "layer", "i"
        )

    def fill(self, entries: DataFrame) -> None:
        """Write the base layer if it does not exist, recording ``n_entries`` in the metadata."""
        if not self.table.version:
            staged = stage(entries)
            partitioned = staged.frame.repartitionByRange("i", F.hash(*entries.columns))
            self._append(partitioned, _BASE, n_entries=staged.rows)
            staged.discard()

    def _append(self, entries: DataFrame, layer: int, **metadata: int) -> None:
        layer_entries = entries.withColumn("layer", F.lit(layer))
        aligned_entries = layer_entries.unionByName(
            self.table.read([]), allowMissingColumns=True
        )
        self.table.commit(aligned_entries, n_appended=1, **metadata)


class StoredMatrix(_MatrixEntryTable):
    """A stored matrix with cell-level upserts, where each cell takes its latest value."""

    def __init__(self, spark: SparkSession, path: str):
        columns = "j bigint, v double, changed_at timestamp_ntz, change_id bigint"
        super().__init__(spark, path, columns)

    def change(self, changes: DataFrame) -> Sized:
        """Append finite-valued changes and return the affected row indices. Zero deletes a cell."""
        latest_changes = stage(latest_values(changes))
        self._append(latest_changes.frame, _CHANGES)
        self.table.compact(lambda versions: latest_values(versions, "layer"))
        return latest_changes.narrowed(latest_changes.frame.select("i").distinct())

    def read(self, rows: Sized | None = None) -> DataFrame:
        """Return the current nonzero cells in ``rows`` (all rows by default)."""
        versions = self.table.read()
        if rows is not None:
            candidates = versions.where(build_pushdown_filter("i", rows.frame))
            versions = balanced_join(candidates, rows, ["i"], "semi")
        return latest_values(versions).where("v <> 0").select("i", "j", "v")


def _get_latest_revisions(entries: DataFrame) -> DataFrame:
    return entries.groupBy("i").agg(F.max("revision").alias("last"))


def _get_current_entries(entries: DataFrame, changes: DataFrame) -> DataFrame:
    joined = balanced_join(entries, _get_latest_revisions(changes), ["i"], "left")
    return joined.where("revision <=> last").drop("last")


class StoredRows(_MatrixEntryTable):
    """A result table updated by replacing whole matrix rows. ``columns`` must include ``v``."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        super().__init__(spark, path, f"{columns}, revision bigint")

    def replace(self, rows: Sized, entries: DataFrame) -> None:
        """Replace the contents of ``rows`` with ``entries``, using tombstones for emptied rows."""
        with_tombstones = entries.unionByName(rows.frame, allowMissingColumns=True)
        self._append(
            with_tombstones.withColumn("revision", F.lit(self.table.version)), _CHANGES
        )
        self.table.compact(lambda changes: _get_current_entries(changes, changes))

    def read(self) -> DataFrame:
        """Return the entries in the latest revision of each matrix row."""
        current_entries = _get_current_entries(
            self.table.read(), self.table.read([_CHANGES])
        )
        return current_entries.where("v IS NOT NULL").drop("revision", "layer")


class ProductStore:
    """Maintains the ``left``, ``right`` and ``product`` tables under ``root``.

    Each product row depends on one row of the left matrix, so only changed rows are updated. They
    are recomputed in full rather than adjusted by deltas, so rounding errors do not accumulate.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.left = StoredMatrix(spark, f"{root}/left")
        self.right = StoredMatrix(spark, f"{root}/right")
        self.product = StoredRows(spark, f"{root}/product", "j bigint, v double")

    def initialise(self, left: DataFrame, right: DataFrame) -> None:
        """Write both matrices and their product, skipping tables that are already initialised."""
        self.left.fill(left)
        self.right.fill(right)
        if not self.product.table.version:
            self.product.fill(multiply(self.left.table.read(), self._right_cells()))

    def apply(self, changes: DataFrame) -> None:
        """Upsert cell changes and recompute the affected product rows. Zero deletes a cell.

        Changes may be duplicated or arrive out of order. To recover from an interrupted run,
        reapply the same changes.
        """
        with scratch_scope():
            affected_rows = self.left.change(changes)
            left_cells = stage(self.left.read(affected_rows)).frame
            right_cells = self._right_cells().where(
                build_pushdown_filter("i", left_cells.select("j"))
            )
            self.product.replace(affected_rows, multiply(left_cells, right_cells))

    def _right_cells(self) -> Sized:
        return Sized(self.right.table.read(), self.right.table.notes["n_entries"])

    def read_left(self) -> DataFrame:
        """Return the nonzero cells of the current left matrix."""
        return self.left.read()

    def read_product(self) -> DataFrame:
        """Return the nonzero cells of the current product."""
        return self.product.read()
