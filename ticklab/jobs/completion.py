"""Low-rank matrix factorisation, evaluated on held-out cells."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.matrix.completion import factorise
from ticklab.sinks.layout import write_table
from ticklab.storage.scratch import observe_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompletionResult:
    """The ``actual`` and ``predicted`` values of the held-out cells, and their RMSE."""

    predictions: DataFrame
    rmse: float | None


def complete_matrix(
    cells: DataFrame, is_held_out: Column, rank: int, output: str
) -> CompletionResult:
    """Fit low-rank factors on the training cells and predict those matching ``is_held_out``.

    Writes ``row_factors``, ``column_factors``, ``column_offsets`` and ``predictions`` under
    ``output``.
    """
    factors = factorise(cells.where(~is_held_out), rank)
    write_table(factors.rows.frame, f"{output}/row_factors")
    write_table(factors.columns.frame, f"{output}/column_factors")
    write_table(factors.offsets.frame, f"{output}/column_offsets")
    predictions, observation = observe_metrics(
        factors.predict(cells.where(is_held_out).withColumnRenamed("v", "actual")),
        rmse=F.expr("sqrt(avg(pow(predicted - actual, 2)))"),
    )
    result = CompletionResult(
        write_table(predictions, f"{output}/predictions"), observation.get["rmse"]
    )
    log.info("root mean squared error of the held-out cells: %s", result.rmse)
    return result
