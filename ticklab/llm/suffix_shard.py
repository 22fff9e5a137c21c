"""Find duplicate windows within one task's shard using a suffix array over its fragments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklab.llm import ragged
from ticklab.llm.excision import merge_spans
from ticklab.llm.induced_sort import PADDING, build_suffix_array
from ticklab.llm.spill import GrowingArray, Workspace

SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]

# The suffix array input reserves symbol 0 for end of text and 1 for end of fragment.
_SEPARATOR, _FIRST_BYTE = 1, 2


class _Shard:
    """Stores the distinct fragments received by a task and their first occurrences."""

    def __init__(self, window: int, workspace: Workspace) -> None:
        self.window, self.workspace = window, workspace
        self.data = GrowingArray(workspace, np.uint8)
        self.fragments = self._columns("anchor", "offset", "length", "first_doc")
        self.places = self._columns("fragment", "variant", "start")
        self._last_fragment = None

    def _columns(self, *names: str) -> dict[str, GrowingArray]:
        return {name: GrowingArray(self.workspace, np.int64) for name in names}

    def _fragment_blocks(self, count: int) -> Iterator[np.ndarray]:
        """Yield row indices in blocks small enough to expand each row to its fragment's bytes."""
        step = max(1, self.workspace.block_rows // self.window)
        return (np.arange(low, min(low + step, count)) for low in range(0, count, step))

    def add(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Store each distinct fragment and return the duplicate rows from later documents."""
        fragment = batch["fragment"]
        doc_id = batch["doc_id"].to_numpy()
        differs_from_prev = pc.not_equal(fragment[1:], fragment[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.append(
            fragment[0].as_py() != self._last_fragment, differs_from_prev
        )
        self._last_fragment = fragment[-1].as_py()
        fragment_idx = np.cumsum(is_new) + (len(self.fragments["anchor"].values) - 1)

        data, offsets = ragged.from_strings(fragment.filter(is_new))
        self.fragments["anchor"].extend(batch["anchor"].to_numpy()[is_new])
        self.fragments["offset"].extend(offsets[:-1] + len(self.data.values))
        self.fragments["length"].extend(np.diff(offsets))
        self.fragments["first_doc"].extend(doc_id[is_new])
        self.data.extend(data)

        is_first = doc_id == self.fragments["first_doc"].values[fragment_idx]
        self.places["fragment"].extend(fragment_idx[is_first])
        for name in ("variant", "start"):
            self.places[name].extend(batch[name].to_numpy()[is_first])
        return batch.filter(~is_first)

    def _text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array input text and the fragment offsets within it.

        A fragment with a unique anchor shares no window with another, so its bytes are omitted.
        """
        anchor, offset, length = (
            self.fragments[n].values for n in ("anchor", "offset", "length")
        )
        text, offsets = (
            GrowingArray(self.workspace, dtype) for dtype in (np.uint16, np.int64)
        )
        offsets.extend(np.zeros(1))
        for rows in self._fragment_blocks(len(anchor)):
            shares_anchor = (rows > 0) & (anchor[rows - 1] == anchor[rows])
            next_anchor = anchor.take(rows + 1, mode="clip")
            shares_anchor |= (rows + 1 < len(anchor)) & (next_anchor == anchor[rows])
            sizes = length[rows[shares_anchor]]
            symbols = self.data.values[
                ragged.concat_ranges(offset[rows[shares_anchor]], sizes)
            ]
            offsets.extend(
                np.cumsum((length[rows] + 1) * shares_anchor) + len(text.values)
            )
            text.extend(
                np.insert(
                    symbols + np.uint16(_FIRST_BYTE), np.cumsum(sizes), _SEPARATOR
                )
            )
        text.extend(np.zeros(PADDING))
        return text.values, offsets.values

    def _repeated(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of positions whose window also occurs in an earlier document's fragment.

        Identical windows are adjacent in the suffix array, with a longest common prefix (LCP) of
        at least the window length.
        """
        suffix_array, lcp = build_suffix_array(text, self.workspace)
        matches = self._columns("position", "doc_id", "group")
        min_doc_id = GrowingArray(self.workspace, np.int64)
        for low, high in self.workspace.blocks(len(suffix_array)):
            matches_prev = np.append(lcp[low : high + 1] >= self.window, False)[
                : high - low + 1
            ]
            rows = np.flatnonzero(matches_prev[:-1] | matches_prev[1:])
            position = suffix_array[low + rows]
            is_group_start = ~matches_prev[rows]
            fragment_idx = np.searchsorted(offsets, position, "right") - 1
            doc_id = self.fragments["first_doc"].values[fragment_idx]
            group = np.cumsum(is_group_start) + (len(min_doc_id.values) - 1)
            min_doc_id.extend(doc_id[is_group_start])
            np.minimum.at(min_doc_id.values, group, doc_id)
            for column, values in zip(matches.values(), (position, doc_id, group)):
                column.extend(values)

        is_duplicate = self.workspace.zeros(bool, len(text))
        for low, high in self.workspace.blocks(len(matches["group"].values)):
            position, doc_id, group = (
                column.values[low:high] for column in matches.values()
            )
            is_duplicate[position] = min_doc_id.values[group] < doc_id
        return is_duplicate

    def partial_repeats(self) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans within the first occurrences of the fragments."""
        text, offsets = self._text()
        if not offsets[-1]:
            return
        is_duplicate = self._repeated(text, offsets)
        for rows in self._fragment_blocks(len(self.places["start"].values)):
            fragment_idx, variant, start = (
                column.values[rows] for column in self.places.values()
            )
            window_counts = (
                offsets[fragment_idx + 1] - offsets[fragment_idx] - self.window
            ).clip(0)
            window_mask = is_duplicate[
                ragged.concat_ranges(offsets[fragment_idx], window_counts)
            ]
            start = ragged.concat_ranges(start, window_counts)[window_mask]
            occurrence_idx = np.repeat(np.arange(len(rows)), window_counts)[window_mask]
            occurrence_idx, start, end = merge_spans(
                occurrence_idx, start, start + self.window
            )
            doc_id = self.fragments["first_doc"].values[fragment_idx[occurrence_idx]]
            yield pa.record_batch(
                [doc_id, variant[occurrence_idx], start, end], SPAN_COLUMNS
            )


def search(
    batches: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from rows sorted by ``anchor``, ``fragment`` and ``doc_id``.

    Rows with a null ``fragment`` are known duplicate spans and are passed through.
    """
    shard = _Shard(window, workspace)
    for batch in batches:
        yield batch.filter(batch["fragment"].is_null()).select(SPAN_COLUMNS)
        if len(fragment_rows := batch.filter(batch["fragment"].is_valid())):
            yield shard.add(fragment_rows).select(SPAN_COLUMNS)
    yield from shard.partial_repeats()
