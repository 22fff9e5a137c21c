"""Streaming matrix-vector product."""

from pyspark.sql import DataFrame, SparkSession

from ticklab.jobs.product_store import StoredMatrix, StoredRows
from ticklab.matrix.product import multiply_vector
from ticklab.sources.tables import SCHEMAS
from ticklab.storage.scratch import stage
from ticklab.streaming.base import StreamJob


class LiveProduct(StreamJob):
    """Maintain a matrix-vector product in ``<root>/product`` from a stream of matrix cell updates.

    The vector is fixed. Rows affected by a batch are recomputed from the stored matrix and
    appended.
    """

    schema = SCHEMAS["matrix_changes"]

    def __init__(
        self, spark: SparkSession, root: str, matrix: DataFrame, vector: DataFrame
    ):
        super().__init__(spark, root)
        self.vector = stage(vector)
        self.matrix = StoredMatrix(spark, f"{root}/matrix")
        self.product = StoredRows(spark, f"{root}/product", "v double, n_cells bigint")
        self.tables += [self.matrix.table, self.product.table]
        self.matrix.fill(matrix)
        if not self.product.table.version:
            self.product.fill(multiply_vector(self.matrix.table.read(), self.vector))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        affected_rows = self.matrix.change(batch)
        self.product.replace(
            affected_rows, multiply_vector(self.matrix.read(affected_rows), self.vector)
        )

    def read(self) -> DataFrame:
        return self.product.read()
