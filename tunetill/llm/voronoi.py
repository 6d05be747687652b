"""Voronoi partitioning and the task-local part of the metric similarity join.

Each member of a region is either a primary or a replica. A matching pair is emitted by the region
where the set with the lower id is a primary. After each split, every set is a primary in one cell
and is replicated to all cells whose primaries could match it, so each pair is emitted exactly once.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

NUM_PIVOTS = 8
# A split must leave at most this fraction of the comparisons. Otherwise the region is a single
# dense cluster that the replication windows cover entirely.
MAX_REMAINING_WORK_RATIO = 0.75
_EPSILON = 1e-9


class SetBlock:
    """Non-empty sets packed into one array for vectorised one-to-many comparisons."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        self._starts = np.concatenate([[0], np.cumsum(self.sizes)])
        unique_elements, self._elements = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._marked = np.zeros(len(unique_elements), dtype=bool)

    def overlaps(self, row: int, start_row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection and union sizes of set ``row`` with each set from ``start_row`` on."""
        query_elements = self._elements[self._starts[row] : self._starts[row + 1]]
        self._marked[query_elements] = True
        hits = self._marked[self._elements[self._starts[start_row] :]]
        self._marked[query_elements] = False
        intersection = np.add.reduceat(
            hits, self._starts[start_row:-1] - self._starts[start_row], dtype=np.int64
        )
        return intersection, self.sizes[row] + self.sizes[start_row:] - intersection


def assign_cells(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's Voronoi cell and a boolean matrix of the replication windows it falls in.

    Let x and y be within Jaccard distance r = ``max_distance``, with y nearest to pivot p and x
    nearest to q. The triangle inequality gives
    d(x, p) <= d(y, p) + r <= d(y, q) + r <= d(x, q) + 2 * r, which defines the window of p.
    Cells are bounded by ``radius``, and a final outlier cell holds the sets outside all of them;
    otherwise a set that is far from every pivot would be replicated to every cell.
    """
    block = SetBlock([*pivots, *sets])
    overlaps = [block.overlaps(row, len(pivots)) for row in range(len(pivots))]
    distances = np.column_stack(
        [1 - intersection / union for intersection, union in overlaps]
    )
    max_distance = float(1 - threshold) + _EPSILON
    radius = float(threshold) / 2
    nearest_distance = distances.min(axis=1)
    cell_ids = np.where(
        nearest_distance <= radius, distances.argmin(axis=1), len(pivots)
    )
    in_window = (
        distances
        <= np.minimum(nearest_distance + 2 * max_distance, radius + max_distance)[
            :, None
        ]
    )
    return cell_ids, np.column_stack(
        [in_window, nearest_distance > radius - max_distance]
    )


def in_core(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a mask of the sets within half the maximum match distance of the consensus set.

    The consensus set holds the elements found in a majority of the pivots. By the triangle
    inequality, any two sets this close to it match, so they need not be compared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    elements, pivot_counts = np.unique(np.concatenate(pivots), return_counts=True)
    intersection, union = SetBlock(
        [elements[2 * pivot_counts > len(pivots)], *sets]
    ).overlaps(0, 1)
    return 2 * denominator * (union - intersection) <= (denominator - numerator) * union


def join_region(
    sets: Sequence[np.ndarray],
    primaries: np.ndarray,
    members: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (primary, matches, similarities) for each primary that matches higher-id members.

    ``primaries`` and ``members`` are ascending indices into ``sets``, which must be sorted by id.
    """
    numerator, denominator = threshold.as_integer_ratio()
    pending_regions = [(primaries, members)] if len(primaries) else []
    while pending_regions:
        primaries, members = pending_regions.pop()
        if cells := _split(sets, primaries, members, threshold):
            pending_regions += cells
            continue
        block = SetBlock([sets[index] for index in (*primaries, *members)])
        for row, offset in enumerate(np.searchsorted(members, primaries, side="right")):
            intersection, union = block.overlaps(row, len(primaries) + offset)
            is_match = denominator * intersection >= numerator * union
            if is_match.any():
                yield primaries[row], members[offset:][is_match], intersection[
                    is_match
                ] / union[is_match]


def _split(
    sets: Sequence[np.ndarray],
    primaries: np.ndarray,
    members: np.ndarray,
    threshold: Fraction,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Partition a region into (primaries, members) cells, or return [] if too little work is saved."""
    if min(len(primaries), len(members)) <= 2 * NUM_PIVOTS:
        return []
    pivots = primaries[np.linspace(0, len(primaries) - 1, NUM_PIVOTS).astype(int)]
    all_indices = np.union1d(primaries, members)
    cell_ids, in_window = assign_cells(
        [sets[i] for i in all_indices], [sets[i] for i in pivots], threshold
    )
    cell_ids, in_window = (
        cell_ids[np.isin(all_indices, primaries)],
        in_window[np.isin(all_indices, members)],
    )
    cells = [
        (primaries[cell_ids == cell], members[in_window[:, cell]])
        for cell in np.unique(cell_ids)
    ]
    comparison_count = sum(
        len(cell_primaries) * len(cell_members)
        for cell_primaries, cell_members in cells
    )
    return (
        cells
        if comparison_count <= MAX_REMAINING_WORK_RATIO * len(primaries) * len(members)
        else []
    )
