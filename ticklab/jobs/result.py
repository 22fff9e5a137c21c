"""Result type for file-based jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's ``output`` DataFrame and the number of ``rejected`` input records it quarantined."""

    output: DataFrame
    rejected: int
