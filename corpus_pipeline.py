"""Convert raw documents to training token ids: filter, deduplicate in two passes, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.llm import jaccard_join, mixing, quality_rules, queries, suffix_dedup
from ticklab.llm.frames import limit_arrow_batch_size
from ticklab.session import build_session
from ticklab.storage.scratch import scratch_path, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy. Null and empty texts are dropped."""
    limit_arrow_batch_size(spark)
    evaluated_df = quality_rules.evaluate_rules(docs.select(*COLUMNS))
    return evaluated_df.where(quality_rules.STANDARD_POLICY.keeps()).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group and one copy of each duplicate row.

    Rows with a null id or no words never match another row and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in a document with a smaller id.

    Only whole characters are removed, and documents that lose all their text are dropped.
    Rows with a null id or with null or empty input text are kept.
    """
    limit_arrow_batch_size(spark)
    deduped_df = suffix_dedup.remove_repeats(docs.select(*COLUMNS), window=50)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    remaining_df = deduped_df.where("n_removed = 0 OR n_removed < n_bytes")
    return remaining_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the weighted source mix, dropping those with no words."""
    return mixing.repeat(queries.weighted_mix(docs.select(*COLUMNS))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into packed 32-bit ids with SHA-256 digests. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    token_columns = "n_tokens", "packed_ids", "ids_sha256", "decoded_sha256"
    return queries.tokenized(docs.select(*COLUMNS)).select(
        "doc_id", "lang", "source", *token_columns
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``. Extra columns are ignored; empty input gives empty output.

    Each stage's output is written to the shared checkpoint directory and read back, and its
    intermediate tables are released before the next stage starts.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_name, stage_fn in STAGES:
        path = scratch_path(spark, stage_name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or via ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
