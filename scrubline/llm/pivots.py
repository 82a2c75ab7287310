"""Task-local steps of a metric-space similarity join on sets (Jacox and Samet, 2008).

Jaccard distance (one minus the similarity) is a metric, and two sets are linked if their distance is at most a given
*radius*. A few members of a region are chosen as pivots and compared with all others. This finds all of the pivots'
links, so they are removed, and each remaining member is assigned to the Voronoi *cell* of its nearest pivot. By the
triangle inequality, a member with a link into another cell is at most twice the radius farther from that cell's pivot
than from its own. Members within this *window* are replicated to that cell, so each cell can be joined independently.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from scrubline.llm.arrays import to_list_array, splitmix64
from scrubline.llm.distinct_sets import unpack_shingles

LINK_SCHEMA = "left bigint, right bigint, similarity double"

# Number of pivots per partitioning step within a task.
LOCAL_PIVOTS = 16

# Members farther than this from all pivots share an outer cell, whose virtual pivot is this far from every member.
OUTER_DISTANCE = 0.5

# Split a region into cells only if they require at most this fraction of its pairwise comparisons.
MAX_SPLIT_COST_RATIO = 0.75

_EPSILON = 1e-9


def find_region_links(
    members: pa.Table, similarity: Fraction, every_link: bool
) -> pa.Table:
    """Find links among ``members`` (``node``, ``component``, packed ``shingles``) by recursive partitioning.

    Members of the same component are already connected and are not linked again. Unless ``every_link`` is set, each
    link merges two components, so a cluster of near-duplicates is resolved after its first few pivots.
    """
    region = _Region(members, similarity, every_link)
    pending = [np.argsort(splitmix64(region.nodes.view(np.uint64)))]
    while pending:
        member_indices = pending.pop()
        pivot_positions = region.outsiders(member_indices)[:LOCAL_PIVOTS]
        if not len(pivot_positions):
            continue
        remaining, cells = region.partition(member_indices, pivot_positions)
        should_split = (cells.sum(axis=1) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
            remaining
        ) ** 2
        pending += [
            cell
            for cell in (
                [remaining[mask] for mask in cells] if should_split else [remaining]
            )
            if len(cell) > 1
        ]
    return region.links()


def partition_block(
    members: pa.Table, similarity: Fraction, every_link: bool
) -> pa.Table:
    """Partition one block of a region that is too large for a task. Every block must contain all ``pivot`` rows.

    Returns the non-pivot members with their updated ``component`` and assigned ``cells``, followed by the link rows.
    """
    members = members.sort_by([("pivot", "descending"), ("node", "ascending")])
    region = _Region(members, similarity, every_link)
    remaining, cells = region.partition(
        np.arange(len(members)), np.flatnonzero(members["pivot"])
    )
    assigned = members.drop_columns(["pivot", "block", "component"]).take(remaining)
    assigned = assigned.append_column(
        "component", pa.array(region.components[remaining])
    )
    assigned = assigned.append_column(
        "cells", to_list_array(np.nonzero(cells.T)[1], cells.sum(axis=0))
    )
    return pa.concat_tables([assigned, region.links()], promote_options="default")


def assign_voronoi_cells(
    distances: np.ndarray, inter_pivot_distances: np.ndarray, radius: float
) -> np.ndarray:
    """Return a boolean (cell, member) assignment matrix, given the (pivot, member) matrix of ``distances``.

    A pivot close to an earlier one gets no cell, because their windows would cover each other. A link between two
    cells is found in the earlier one, so members are only replicated to earlier cells.
    """
    centres: list[int] = []
    for pivot, pivot_distances in enumerate(inter_pivot_distances):
        if (pivot_distances[centres] > 4 * radius).all():
            centres.append(pivot)
    centre_distances = np.vstack(
        [distances[centres], np.full(distances.shape[1], OUTER_DISTANCE)]
    )
    in_window = centre_distances <= centre_distances.min(axis=0) + 2 * radius + _EPSILON
    return in_window & (
        np.arange(len(centre_distances))[:, None] <= centre_distances.argmin(axis=0)
    )


class _Region:
    """Sets encoded as bitmaps over the shingles shared by at least two of them, plus the links found so far."""

    def __init__(
        self, members: pa.Table, similarity: Fraction, every_link: bool
    ) -> None:
        self.nodes = members["node"].to_numpy()
        self.components = members["component"].to_numpy().copy()
        self._similarity = similarity
        self._every_link = every_link
        self._links = [(self.nodes[:0], self.nodes[:0], np.zeros(0))]

        # Encode shingles in order of first appearance, so each set's bits span few 64-bit words.
        shingles, self._sizes = unpack_shingles(members["shingles"].combine_chunks())
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        member_indices = np.repeat(np.arange(len(members)), self._sizes)[
            is_shared[codes]
        ]
        bits = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        self._words = np.zeros((is_shared.sum() // 64 + 1, len(members)), np.uint64)
        np.add.at(
            self._words.ravel(),
            (bits >> 6) * len(members) + member_indices,
            1 << (bits & 63).view(np.uint64),
        )

    def outsiders(self, members: np.ndarray) -> np.ndarray:
        """Return the positions in ``members`` that do not belong to the largest component among them."""
        components = self.components[members]
        labels, counts = np.unique(components, return_counts=True)
        return np.flatnonzero(components != labels[counts.argmax()])

    def partition(
        self, members: np.ndarray, pivot_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition ``members`` around those at ``pivot_positions``. Return the non-pivot members and their cells."""
        distances = np.zeros((len(pivot_positions), len(members)))
        # Process the first pivot last, so that all blocks of a region agree on its component label.
        for i in reversed(range(len(pivot_positions))):
            distances[i] = self._measure(members[pivot_positions[i]], members)
        cells = assign_voronoi_cells(
            np.delete(distances, pivot_positions, axis=1),
            distances[:, pivot_positions],
            float(1 - self._similarity),
        )
        return np.delete(members, pivot_positions), cells

    def links(self) -> pa.Table:
        """Return all links found so far, with the smaller node id in ``left``."""
        src, dst, similarity = map(np.concatenate, zip(*self._links))
        return pa.table(
            {
                "left": np.minimum(src, dst),
                "right": np.maximum(src, dst),
                "similarity": similarity,
            }
        )

    def _measure(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Return Jaccard distances from ``pivot`` to ``members`` and record its links, using exact integer checks."""
        word_indices = np.flatnonzero(self._words[:, pivot])[:, None]
        intersection = np.bitwise_count(
            self._words[word_indices, members] & self._words[word_indices, pivot]
        ).sum(axis=0, dtype=np.int64)
        intersection[members == pivot] = self._sizes[pivot]
        union = self._sizes[members] + self._sizes[pivot] - intersection

        numerator, denominator = self._similarity.as_integer_ratio()
        is_similar = intersection * denominator >= union * numerator
        components = self.components[members]
        is_new = is_similar & (components != self.components[pivot])
        self._links.append(
            (
                np.full(is_new.sum(), self.nodes[pivot]),
                self.nodes[members[is_new]],
                (intersection / union)[is_new],
            )
        )
        if not self._every_link:
            self.components[np.isin(self.components, components[is_similar])] = (
                self.nodes[pivot]
            )
        return 1 - intersection / union
