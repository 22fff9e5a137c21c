"""Find exact duplicate documents, which the deduplication operators collapse as a first step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.operators.skew import balanced_join


def find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return the rows that share a ``digest`` with a smaller ``doc_id``.

    Adds ``original``, the smallest ``doc_id`` with that digest.
    """
    originals = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    return balanced_join(digests, originals, ["digest"]).where("doc_id > original")
