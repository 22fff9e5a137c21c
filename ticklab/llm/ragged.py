"""Ragged arrays stored as a flat NumPy array plus ``offsets`` marking the segment boundaries."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to zero."""
    return np.diff(offsets_from_lengths(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def chunk_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group segments into balanced slices of about ``target_size`` elements, never splitting one."""
    offsets = offsets_from_lengths(lengths)
    target_offsets = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / target_size)), endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(lengths))
    )
    return map(slice, boundaries.tolist(), boundaries[1:].tolist())


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def to_strings(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from flat bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def replace_rows(array: pa.Array, indices: np.ndarray, values: pa.Array) -> pa.Array:
    """Return a copy of ``array`` with the rows at ``indices`` replaced by ``values``."""
    take_indices = np.arange(len(array))
    take_indices[indices] = len(array) + np.arange(len(indices))
    return pa.concat_arrays([array, values]).take(take_indices)


def value_lengths(array: pa.Array) -> np.ndarray:
    """Return the length of each list or the byte length of each string, with zero for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_fn(array).fill_null(0).to_numpy()


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array."""
    return lists.flatten().to_numpy(zero_copy_only=False), offsets_from_lengths(
        value_lengths(lists)
    )


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def character_positions(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the characters of UTF-8 ``data`` that start before each byte position."""
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    return positions - np.searchsorted(continuations, positions)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode strings into flat code points and their offsets."""
    data, offsets = from_strings(strings)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, character_positions(data, offsets)


def classify_code_points(
    points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to a uint8 class id, calling ``classify`` once per distinct character."""
    unique_points = np.flatnonzero(np.bincount(points))
    lookup = np.zeros(points.max(initial=0) + 1, np.uint8)
    lookup[unique_points] = [classify(chr(point)) for point in unique_points]
    return lookup[points]
