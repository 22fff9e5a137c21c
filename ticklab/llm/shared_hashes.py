"""Find the hashes each text shares with other texts, along with their corpus frequencies.

A text has roughly one hash per word, and most are unique in the corpus. Hashes are shuffled in
binary packets, and only the shared ones are sent back, also packed. Once a task identifies a hash
as frequent, it emits only a partial count, and the total is joined back to the texts later. This
avoids skew: no single task receives or holds every occurrence of a frequent hash.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.llm import ragged
from ticklab.llm.frames import slice_batches, materialize, skew_join
from ticklab.llm.words import mix64
from ticklab.operators.skew import task_count
from ticklab.storage.scratch import Staged

HASH_BITS = 56
HASH_MASK = (1 << HASH_BITS) - 1

BUCKET_ENTRIES = 2_000_000
"""Average number of hash occurrences a task counts at a time."""

Hasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""Maps a slice of texts to parallel arrays of ascending text indices and unsigned hashes."""

_Pairs = tuple[np.ndarray, np.ndarray]
# Packet kinds: hashes paired with text keys, with counts, or with keys pending a total count.
_OCCURRENCES, _TOTALS, _WAITING = range(3)
_PACKET_SCHEMA = "bucket int, kind bigint, hashes binary, values binary"
_REPLY_SCHEMA = "kind bigint, label bigint, tokens binary, keys binary"
_SLICE_FREQUENCY_THRESHOLD = 4
_BUCKET_FREQUENCY_THRESHOLD = 1024
_EMPTY_INT64 = np.zeros(0, np.int64)


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate unsigned hashes to the top ``HASH_BITS`` bits, which are stored in tokens."""
    return (hashes >> (64 - HASH_BITS)).view(np.int64)


def encode_tokens(hashes: np.ndarray | int, frequency: np.ndarray | int) -> np.ndarray:
    """Pack the log frequency into the bits above each truncated hash, so rare hashes sort first."""
    return (3 * np.log2(frequency)).astype(np.int64) << HASH_BITS | hashes


def _concat_and_sort(parts: list[_Pairs]) -> _Pairs:
    """Concatenate the pairs and stable-sort them by their first element."""
    hashes, values = (
        np.concatenate(column) for column in zip((_EMPTY_INT64, _EMPTY_INT64), *parts)
    )
    order = np.argsort(hashes, kind="stable")
    return hashes[order], values[order]


class _HashCounter:
    """Tracks individual occurrences of rare hashes and only total counts of frequent ones."""

    def __init__(self) -> None:
        self.parts: dict[int, list[_Pairs]] = {_OCCURRENCES: [], _TOTALS: []}

    def size(self) -> int:
        return sum(len(hashes) for parts in self.parts.values() for hashes, _ in parts)

    def condense(self, frequency_threshold: int) -> _Pairs:
        """Compact each kind into one sorted part and return the occurrences replaced by totals."""
        hashes, keys = _concat_and_sort(self.parts.pop(_OCCURRENCES))
        is_first = ragged.run_start_mask(hashes, keys)
        hashes, keys = hashes[is_first], keys[is_first]
        new_frequent = hashes[frequency_threshold - 1 :]
        new_frequent = np.unique(
            new_frequent[new_frequent == hashes[: len(new_frequent)]]
        )
        frequent, counts = _concat_and_sort(
            [*self.parts[_TOTALS], (new_frequent, np.zeros_like(new_frequent))]
        )
        bounds = ragged.run_offsets(frequent)
        frequent = frequent[bounds[:-1]]
        counts = ragged.segment_sums(counts, bounds)

        starts = np.searchsorted(hashes, frequent)
        new_counts = np.searchsorted(hashes, frequent, "right") - starts
        evicted = ragged.concat_ranges(starts, new_counts)
        self.parts[_TOTALS] = [(frequent, counts + new_counts)]
        self.parts[_OCCURRENCES] = [
            (np.delete(hashes, evicted), np.delete(keys, evicted))
        ]
        return hashes[evicted], keys[evicted]


def _bucket_ids(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(values) % np.uint64(buckets)).astype(np.int32)


def _encode_packets(kind: int, pairs: _Pairs, buckets: int) -> pa.RecordBatch:
    hashes, values = pairs
    # Pending keys are forwarded without aggregation, so each slice can use a different salt.
    bucket = _bucket_ids(hashes + values.sum() if kind == _WAITING else hashes, buckets)
    # Sorting puts equal keys in runs, which improves shuffle compression.
    order = np.lexsort((values, bucket))
    bounds = ragged.run_offsets(bucket[order])
    packed = (
        hashes[order]
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : HASH_BITS // 8]
        .ravel()
    )
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]],
            "kind": np.full(len(bounds) - 1, kind),
            "hashes": ragged.to_strings(packed, bounds * (HASH_BITS // 8), pa.binary()),
            "values": ragged.to_strings(
                values[order].view(np.uint8), bounds * 8, pa.binary()
            ),
        }
    )


def _decode_packets(packets: pa.RecordBatch, kind: int) -> _Pairs:
    packets = packets.filter(pc.equal(packets["kind"], kind))
    packed = ragged.from_strings(packets["hashes"])[0].reshape(-1, HASH_BITS // 8)
    hashes = np.pad(packed, ((0, 0), (0, 8 - HASH_BITS // 8))).view("<i8").ravel()
    return hashes, _decode_int64(packets["values"])


def _partition_hashes(
    batches: Iterator[pa.RecordBatch], hasher: Hasher, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        counter, (text_idx, hashes) = _HashCounter(), hasher(batch["text"])
        counter.parts[_OCCURRENCES].append(
            (truncate_hashes(hashes), batch["key"].to_numpy()[text_idx])
        )
        yield _encode_packets(
            _WAITING, counter.condense(_SLICE_FREQUENCY_THRESHOLD), buckets
        )
        for kind, (pairs,) in counter.parts.items():
            yield _encode_packets(kind, pairs, buckets)


def _encode_replies(
    kind: int, label: np.ndarray, tokens: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    """Pack tokens and keys into one row per ``label``, which is a key bucket ID or a hash."""
    order = np.lexsort((keys, label))
    bounds = ragged.run_offsets(label[order])
    return pa.record_batch(
        {
            "kind": np.full(len(bounds) - 1, kind),
            "label": label[order[bounds[:-1]]].astype(np.int64),
            "tokens": ragged.to_strings(
                tokens[order].view(np.uint8), bounds * 8, pa.binary()
            ),
            "keys": ragged.to_strings(
                keys[order].view(np.uint8), bounds * 8, pa.binary()
            ),
        }
    )


def _decode_int64(packed: pa.Array) -> np.ndarray:
    return ragged.from_strings(packed)[0].view(np.int64)


def _count_bucket(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    def encode_pending(hashes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        return _encode_replies(_WAITING, hashes, hashes, keys)

    counter = _HashCounter()
    size_limit = 2 * BUCKET_ENTRIES
    for packets in batches:
        yield encode_pending(*_decode_packets(packets, _WAITING))
        for kind, parts in counter.parts.items():
            parts.append(_decode_packets(packets, kind))
        if counter.size() > size_limit:
            yield encode_pending(*counter.condense(_BUCKET_FREQUENCY_THRESHOLD))
            size_limit = counter.size() + BUCKET_ENTRIES
    yield encode_pending(*counter.condense(_BUCKET_FREQUENCY_THRESHOLD))

    ((frequent, totals),), ((hashes, keys),) = (
        counter.parts[_TOTALS],
        counter.parts[_OCCURRENCES],
    )
    yield _encode_replies(_TOTALS, frequent, encode_tokens(frequent, totals), totals)
    is_repeat = ~ragged.run_start_mask(hashes)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    hashes, keys = hashes[is_shared], keys[is_shared]
    counts = np.diff(ragged.run_offsets(hashes))
    tokens = encode_tokens(hashes, counts.repeat(counts))
    yield _encode_replies(_OCCURRENCES, _bucket_ids(keys, buckets), tokens, keys)


def _resolve_pending_keys(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield replies for pending keys. Each input row holds the single token for its hash."""
    for batch in slice_batches(batches, "keys"):
        keys = _decode_int64(batch["keys"])
        tokens = _decode_int64(batch["tokens"]).repeat(
            ragged.value_lengths(batch["keys"]) // 8
        )
        yield _encode_replies(_OCCURRENCES, _bucket_ids(keys, buckets), tokens, keys)


def _collect_tokens_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def deduplicate(parts: list[_Pairs]) -> _Pairs:
        tokens, keys = _concat_and_sort(parts)
        keys, tokens = _concat_and_sort([(keys, tokens)])
        is_first = ragged.run_start_mask(keys, tokens)
        return tokens[is_first], keys[is_first]

    parts: list[_Pairs] = []
    for replies in batches:
        parts.append((_decode_int64(replies["tokens"]), _decode_int64(replies["keys"])))
        if sum(len(keys) for _, keys in parts[1:]) > BUCKET_ENTRIES:
            parts = [deduplicate(parts)]
    tokens, keys = deduplicate(parts)
    bounds = ragged.run_offsets(keys)
    yield pa.record_batch(
        {"key": keys[bounds[:-1]], "tokens": ragged.to_lists(tokens, bounds)}
    )


def find_shared_tokens(
    texts: DataFrame, hasher: Hasher, expected_hashes: int
) -> Staged:
    """Return the ``tokens`` of the hashes that each ``key`` in ``texts`` shares with other rows.

    Tokens are deduplicated and sorted rarest first; keys with no shared hashes are omitted.
    ``expected_hashes`` estimates the total number of hashes across all texts. The result's
    ``facts["tokens"]`` holds the total number of tokens returned.
    """
    buckets = max(
        task_count(texts.sparkSession), math.ceil(expected_hashes / BUCKET_ENTRIES)
    )
    replies = materialize(
        texts.select("key", "text")
        # Sort so that a retried task produces the same slices regardless of input row order.
        .sortWithinPartitions("key", "text")
        .mapInArrow(
            partial(_partition_hashes, hasher=hasher, buckets=buckets), _PACKET_SCHEMA
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_count_bucket, buckets=buckets), _REPLY_SCHEMA)
    )
    resolved_df, totals_df, pending_df = (
        replies.frame.where(F.col("kind") == kind)
        for kind in (_OCCURRENCES, _TOTALS, _WAITING)
    )
    joined_df = skew_join(
        pending_df.select("label", "keys"), totals_df.drop("kind", "keys"), ["label"]
    )
    result = materialize(
        joined_df.mapInArrow(
            partial(_resolve_pending_keys, buckets=buckets), _REPLY_SCHEMA
        )
        .unionByName(resolved_df)
        .repartitionById(buckets, F.col("label").cast("int"))
        .mapInArrow(_collect_tokens_by_key, "key bigint, tokens array<bigint>"),
        tokens=F.sum(F.size("tokens")),
    )
    replies.discard()
    return result
