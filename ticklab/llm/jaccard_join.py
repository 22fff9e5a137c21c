"""Jaccard similarity self-join on word shingle sets, using prefix filtering (Xiao et al., 2008).

With each set sorted by ascending document frequency, two similar sets must share a shingle in their
prefixes. Candidate pairs are generated by joining on prefix shingles, pruned by length, positional
and suffix filters, and verified once each. The join is exact up to collisions of 56-bit hashes.

Shingles unique to one set sort first and cannot match, so only their count is stored. This prunes
most documents before candidate generation. Identical sets are deduplicated before the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklab.llm import ragged, shingles
from ticklab.llm.components import connected_components
from ticklab.llm.copies import find_exact_duplicates
from ticklab.llm.frames import (
    SLICE_BYTES,
    apply_sliced_udf,
    row_key,
    materialize,
    skew_join,
    sanitized_text,
    with_struct_fields,
    pack_row,
)
from ticklab.llm.shared_hashes import find_shared_tokens
from ticklab.llm.shingles import PARITY_WORDS
from ticklab.operators.skew import (
    balanced_join,
    broadcast_if_small,
    fits_broadcast,
    hash_repartition,
)
from ticklab.storage.scratch import Sized, Staged

# With at most this many remaining pairs per posting, checking all is cheaper than another pivot pass.
_SMALL_PAIR_COUNT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the minimum Jaccard similarity for a match, in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def least_overlap(self) -> Column:
        """Return the minimum overlap that a set of this ``size`` needs to match any other set."""
        return F.expr(f"({self.percent} * size + 99) div 100")

    def needed(self, size_col: str, other_size_col: str) -> Column:
        """Return the minimum overlap that two sets of the given sizes need to match."""
        denominator = 100 + self.percent
        return F.expr(
            f"({self.percent} * ({size_col} + {other_size_col}) + {denominator - 1}) div {denominator}"
        )

    def may_link(self) -> Column:
        """Check the length and positional filters for a posting and an ``other`` of the same shingle."""
        size_cols = "size", "other.size"
        length_filter = 100 * F.least(*size_cols) >= self.percent * F.greatest(
            *size_cols
        )
        return length_filter & (
            F.least("rest", "other.rest") >= self.needed(*size_cols)
        )

    def parities_allow(self) -> Column:
        """Check whether the parity sketches of two sets' ``shared`` shingles allow enough overlap."""
        hamming_distance_sql = " + ".join(
            f"bit_count({word} ^ other.{word})" for word in PARITY_WORDS
        )
        twice_max_overlap = F.expr(f"shared + other.shared - ({hamming_distance_sql})")
        return twice_max_overlap >= 2 * self.needed("size", "other.size")


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        token_arrays = (
            ragged.from_lists(batch[name]) for name in ("tokens", "other_tokens")
        )
        left_sets, right_sets = (
            np.split(tokens, offsets[1:-1]) for tokens, offsets in token_arrays
        )
        overlaps = map(
            shingles.sufficient_overlap,
            left_sets,
            right_sets,
            batch["needed"].to_pylist(),
        )
        result = batch.drop_columns(["tokens", "other_tokens", "needed"])
        yield result.append_column("overlap", pa.array(overlaps, pa.int64()))


class _JaccardJoin:
    """Self-join of one corpus: ``rows`` holds document metadata, ``sets`` the sets that may match."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        width = similarity.width
        row_key_cols = list(row_key())
        texts = docs.select("doc_id", sanitized_text().alias("text")).withColumns(
            row_key()
        )
        set_summary = apply_sliced_udf(
            partial(shingles.describe_sets, width=width),
            "size bigint, digest binary",
            texts.text,
        )
        self.rows = materialize(with_struct_fields(texts, set_summary).drop("text"))
        valid_docs = self.rows.frame.where("doc_id IS NOT NULL AND size > 0")
        self.copies = find_exact_duplicates(valid_docs).selectExpr(
            "original AS a", "doc_id AS b"
        )

        representative = F.min(F.struct(*row_key_cols, "size")).alias("first")
        distinct_docs = (
            valid_docs.groupBy("digest").agg(representative).select("first.*")
        )
        keyed_docs = materialize(
            distinct_docs.withColumn("key", F.monotonically_increasing_id()),
            n=F.sum("size"),
        )
        shared_tokens = find_shared_tokens(
            texts.join(
                broadcast_if_small(keyed_docs.select(*row_key_cols, "key")),
                row_key_cols,
            ),
            partial(shingles.shingle_hashes, width=width),
            keyed_docs.facts["n"] or 0,
        )
        sets = shared_tokens.frame.join(
            broadcast_if_small(keyed_docs.select("key", "doc_id", "size")), "key"
        )
        self.sets = materialize(
            sets.where(F.size("tokens") >= similarity.least_overlap())
        ).frame
        shared_tokens.discard()

    def postings(self) -> DataFrame:
        """Return a row per shared ``token`` in a set's prefix; ``rest`` counts it and all later tokens."""
        prefix = F.slice(
            "tokens", 1, F.size("tokens") - self.similarity.least_overlap() + 1
        )
        exploded = self.sets.withColumn("n", F.size("tokens")).select(
            "*", F.posexplode(prefix)
        )
        return exploded.selectExpr(
            "col AS token", "key", "size", "n - pos AS rest", "doc_id AS component"
        )

    def _sketches(self) -> Staged:
        schema = ", ".join(f"{word} bigint" for word in PARITY_WORDS)
        parities = apply_sliced_udf(
            shingles.parities, schema, F.col("tokens"), limit=SLICE_BYTES // 8
        )
        sketches = with_struct_fields(self.sets, parities).withColumn(
            "shared", F.size("tokens")
        )
        return materialize(sketches.select("key", "shared", *PARITY_WORDS))

    def all_candidates(self, postings: DataFrame) -> DataFrame:
        """Return the cross-component pairs that pass all filters for at least one token.

        The smaller set of a pair must have that token in a shorter indexing prefix. Postings are
        first joined to the index aggregated by component, so pairs within a component are never
        generated. The parity filter prunes most pairs in groups just below the similarity threshold.
        """
        postings = balanced_join(postings, self._sketches(), ["key"])
        index_postings = postings.where(
            F.col("rest") >= self.similarity.needed("size", "size")
        )
        other_struct_sql = (
            f"struct(size, key, rest, shared, {', '.join(PARITY_WORDS)}) AS other"
        )
        index = materialize(
            index_postings.selectExpr("token", "component AS target", other_struct_sql)
        )
        targets = index.frame.groupBy("token", "target").agg(
            F.min("other").alias("other"), F.expr("count(1) > 1 AS several")
        )
        passes_filters = self.similarity.may_link() & self.similarity.parities_allow()
        may_match_smallest = F.col("rest") >= self.similarity.needed(
            "size", "other.size"
        )
        component_matches = balanced_join(
            hash_repartition(postings, "key"), index.narrowed(targets), ["token"]
        ).where(
            F.expr("component <> target AND other.size <= size")
            & F.when(F.col("several"), may_match_smallest).otherwise(passes_filters)
        )
        pairs = balanced_join(
            component_matches.drop("other"), index, ["token", "target"]
        )
        return pairs.where(F.expr("other.size <= size") & passes_filters)

    def verify(self, candidates: DataFrame, previous_results: list[Staged]) -> Staged:
        """Compute ``overlap`` for each pair not in ``previous_results``; null if below the threshold."""
        pair = F.sort_array(F.array("key", "other.key")).alias("pair")
        pairs = candidates.groupBy(pair).agg(F.min("other.key").alias("other"))
        for result in previous_results:
            pairs = pairs.join(result.frame.select("pair"), "pair", "anti")
        new_pairs = materialize(
            pairs.withColumn("key", F.expr("if(pair[0] = other, pair[1], pair[0])"))
        )
        sets = self.sets
        candidate_keys = new_pairs.repeated(
            new_pairs.frame.selectExpr("explode(pair) AS key"), 2
        )
        if fits_broadcast(candidate_keys):
            sets = sets.join(F.broadcast(candidate_keys.frame), "key", "semi")
        other_sets = sets.selectExpr(
            "key AS other",
            "doc_id AS b",
            "size AS other_size",
            "tokens AS other_tokens",
        )
        # The other set may be a pivot with many pairs. Join it last, when the rows are large
        # enough for the skew to be detected.
        pairs_with_tokens = skew_join(
            skew_join(new_pairs.frame, sets, ["key"]), other_sets, ["other"]
        ).select(
            "pair",
            F.col("doc_id").alias("a"),
            "b",
            F.expr("size + other_size AS sizes"),
            "tokens",
            "other_tokens",
            self.similarity.needed("size", "other_size").alias("needed"),
        )
        schema = "pair array<bigint>, a bigint, b bigint, sizes bigint, overlap bigint"
        return materialize(
            pairs_with_tokens.mapInArrow(_verify_candidates, schema),
            links=F.count("overlap"),
        )

    def roots(self) -> Sized:
        """Find the connected components of the similarity graph, skipping already connected pairs.

        Each pass compares a token's sets only with its pivot, the set in which the token has the
        earliest relative position. This connects a group of near-duplicates in linear time. When
        few pairs remain, or a pass no longer halves their number, all remaining pairs are checked.
        """
        postings = self.postings()
        edges = self.copies
        roots = None
        results: list[Staged] = []
        previous_n_pairs, is_last_pass = math.inf, False
        while (
            not is_last_pass and (tokens := _find_cross_component_tokens(postings)).rows
        ):
            n_pairs = tokens.facts["pairs"]
            n_postings = tokens.facts["members"]
            is_last_pass = (
                bool(results)
                and not _SMALL_PAIR_COUNT * n_postings < n_pairs <= previous_n_pairs / 2
            )
            pivots = tokens.frame.select("token", "other")
            postings_with_pivot = materialize(
                skew_join(postings, pivots, ["token"])
            ).frame
            if is_last_pass:
                candidates = self.all_candidates(postings_with_pivot.drop("other"))
            else:
                candidates = postings_with_pivot.where("component <> other.component")
                candidates = candidates.where(self.similarity.may_link())
            results.append(self.verify(candidates, results))
            # Drop each pivot's posting: it has been compared with all other postings of its token.
            postings = postings_with_pivot.where("key <> other.key").drop("other")
            previous_n_pairs = n_pairs
            if results[-1].facts["links"]:
                new_edges = (
                    results[-1].frame.where("overlap IS NOT NULL").select("a", "b")
                )
                roots = connected_components(edges.unionByName(new_edges))
                edges = roots.frame.selectExpr("node AS a", "root AS b")
                postings = _relabel_with_roots(postings, "component", roots)
        return roots or connected_components(edges)


def _find_cross_component_tokens(postings: DataFrame) -> Staged:
    """Return the tokens that occur in multiple components, each with its pivot as ``other``."""
    posting = F.expr("struct(rest / size AS earliness, key, size, rest, component)")
    per_component = postings.groupBy("token", "component").agg(
        F.max(posting).alias("other"), F.count("*").cast("double").alias("n")
    )
    per_token = per_component.groupBy("token").agg(
        F.max("other").alias("other"),
        F.count("*").alias("components"),
        F.sum("n").alias("members"),
        F.expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS pairs"),
    )
    return materialize(
        per_token.where("components > 1"),
        pairs=F.sum("pairs"),
        members=F.sum("members"),
    )


def _relabel_with_roots(df: DataFrame, column: str, roots: Sized) -> DataFrame:
    joined = balanced_join(
        df, roots.select(f"node AS {column}", "root"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair as ``doc_a`` < ``doc_b`` with its ``jaccard`` similarity.

    Documents with identical shingle sets are represented by their smallest id; the others are
    paired only with that id. See ``near_duplicate_groups`` for edge cases.
    """
    join = _JaccardJoin(docs, similarity)
    verified_pairs = join.verify(join.all_candidates(join.postings()), []).frame
    matches = verified_pairs.selectExpr(
        "a", "b", "overlap / (sizes - overlap) AS jaccard"
    ).dropna()
    return (
        matches.unionByName(join.copies.withColumn("jaccard", F.lit(1.0)))
        .groupBy(F.least("a", "b").alias("doc_a"), F.greatest("a", "b").alias("doc_b"))
        .agg(F.max("jaccard").alias("jaccard"))
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, its group's smallest id.

    A text that is null or has no words has no shingles and no matches. A row with a null id has no
    matches and a null ``component_id``. Rows sharing an id, including duplicate rows, count as one
    document with the matches of all its texts. The similarity threshold is inclusive. Other columns
    are ignored, and empty input gives an empty result.
    """
    join = _JaccardJoin(docs, similarity)
    initial_groups = join.rows.frame.selectExpr(
        "doc_id", "size AS n_shingles", "doc_id AS component_id"
    )
    return _relabel_with_roots(initial_groups, "component_id", join.roots()).select(
        initial_groups.columns
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, unchanged.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    join = _JaccardJoin(docs, similarity)
    row_key_cols = list(row_key())
    ids_to_drop = broadcast_if_small(join.roots().select("node AS doc_id"))
    retained_docs = pack_row(docs, **row_key()).join(ids_to_drop, "doc_id", "anti")
    id_counts = join.rows.frame.groupBy("doc_id").count()
    duplicate_ids = materialize(
        id_counts.where("doc_id IS NOT NULL AND count > 1").select("doc_id")
    )
    if not duplicate_ids.rows:
        return retained_docs.select("row.*")
    unique_id_docs, duplicate_id_docs = (
        retained_docs.join(broadcast_if_small(duplicate_ids), "doc_id", how)
        for how in ("anti", "semi")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*row_key_cols).orderBy(F.to_json("row"))
    )
    deduplicated_docs = duplicate_id_docs.withColumn("turn", row_number).where(
        "turn = 1"
    )
    return unique_id_docs.select("row.*").unionByName(deduplicated_docs.select("row.*"))
