"""Assemble CSV lines into records within the task that reads them.

A task cannot know whether its file split starts inside a quoted field, so it speculatively parses both *start states*:
0 (outside) and 1 (inside). Almost any line with a quote is invalid under one of them, after which lines are merged
using the other (Ge et al., SIGMOD 2019). The actual start state is resolved later from the quotes in preceding splits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAGMENT_SCHEMA = (
    "file string, offset bigint, line bigint, text string, odd boolean, turn boolean, "
    "place_0 bigint, place_1 bigint, broken_0 boolean, broken_1 boolean"
)
_FRAGMENT_COLUMNS = [column.split()[0] for column in FRAGMENT_SCHEMA.split(", ")]


def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge lines, in read order, into *fragments*, which are complete records wherever the boundaries are known.

    Args:
        batches: Lines with their ``file``, split ``offset`` and ``text``, plus flags for whether each line is
            ``empty``, toggles the quote state (``turn``), and is valid when starting outside (``fits_outside``) or
            inside (``fits_inside``) a quoted field.

    Yields:
        Fragments with the index of their first ``line`` in the split, whether an ``odd`` number of toggles precedes
        them in the split, and whether they toggle the quote state (``turn``). For each start state, ``place`` is the
        record number within the split, and ``broken`` is true if any line up to the fragment's end is malformed.
    """
    for (_, offset), split_batches in groupby(
        _slice_batches_by_split(batches),
        lambda batch: (batch["file"][0], batch["offset"][0]),
    ):
        parse_state = _SplitParseState(begins_file=offset.as_py() == 0)
        buffered = []
        for batch in split_batches:
            fragments, remainder = parse_state.advance(
                pa.concat_batches([*buffered, batch]), to_end=False
            )
            buffered = [remainder] if len(remainder) else []
            yield fragments
        for remainder in buffered:
            yield parse_state.advance(remainder, to_end=True)[0]


class _SplitParseState:
    """Parser state for one file split, tracked for both possible start states."""

    def __init__(self, begins_file: bool) -> None:
        self._lines = 0
        self._turns = np.array([[0], [1]])
        self._records = np.zeros((2, 1), np.int64)
        self._broken = np.array([[False], [begins_file]])

    def advance(
        self, lines: pa.RecordBatch, to_end: bool
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Parse the next batch and return its fragments and any trailing lines whose fragment may be incomplete.

        A fragment that spans the entire batch is not buffered, so an unclosed quote cannot grow memory usage.
        """
        is_empty, toggles_quote, valid_outside, valid_inside = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("empty", "turn", "fits_outside", "fits_inside")
        )
        toggle_counts = self._turns + np.cumsum(toggles_quote)
        in_quotes = (toggle_counts - toggles_quote) % 2 == 1
        record_counts = self._records + np.cumsum(~in_quotes & ~is_empty, axis=1)
        has_error = self._broken | np.logical_or.accumulate(
            ~np.where(in_quotes, valid_inside, valid_outside), axis=1
        )

        is_continuation = (in_quotes[:, 1:] | has_error[:, :-1]).all(axis=0)
        boundaries = np.flatnonzero(
            np.r_[True, ~is_continuation, to_end or is_continuation.all()]
        )
        start_indices = boundaries[:-1]
        end_indices = boundaries[1:] - 1
        columns = [
            lines["file"].take(start_indices),
            lines["offset"].take(start_indices),
            self._lines + start_indices,
            pc.binary_join(
                pa.ListArray.from_arrays(boundaries, lines["text"]),
                pa.scalar("\n", lines["text"].type),
            ),
            in_quotes[0, start_indices],
            in_quotes[0, start_indices] != toggle_counts[0, end_indices] % 2,
            *record_counts[:, start_indices],
            *has_error[:, end_indices],
        ]
        self._lines += boundaries[-1]
        self._turns, self._records, self._broken = (
            state[:, end_indices[-1:]]
            for state in (toggle_counts, record_counts, has_error)
        )
        return (
            pa.record_batch(columns, names=_FRAGMENT_COLUMNS),
            lines[boundaries[-1] :],
        )


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches at file split boundaries so that each output batch belongs to a single split."""
    for batch in filter(len, batches):
        split_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "offset")
            )
        )
        boundaries = np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )
