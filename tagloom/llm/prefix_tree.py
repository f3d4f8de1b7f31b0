"""A trie of sorted sets for batched Jaccard similarity search."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tagloom.llm.batches import lengths_to_offsets

# Probes are batched to keep their membership matrix within this many bytes.
_MAX_CELLS = 1 << 24
# Number of edge elements to process between checks of the pruning bounds.
_STRIDE = 256


@dataclass(slots=True)
class _Node:
    """A trie node whose `edge` ends `depth` elements from the root, with pruning bounds for the sets in its subtree."""

    edge: np.ndarray
    depth: int
    longest: int
    smallest: int
    member: int | None
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of sets sorted in ascending order, with common prefixes stored once.

    A set's size may exceed its array length: elements unique to one set can be omitted, as they only add to the union.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._elements = np.unique(np.concatenate(sets))
        encoded = [np.searchsorted(self._elements, elements) for elements in sets]
        order = sorted(
            range(len(sets)), key=lambda member: encoded[member].astype(">u4").tobytes()
        )
        paths = [encoded[member] for member in order]
        lengths = [len(path) for path in paths]
        sizes = sizes[order].tolist()
        prefix_lengths = [
            _common_prefix_length(path, next_path)
            for path, next_path in pairwise(paths)
        ]

        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(paths), 0)]
        while stack:
            siblings, start, end, parent_depth = stack.pop()
            depth = min(prefix_lengths[start : end - 1], default=lengths[start])
            member = order[start] if end - start == 1 else None
            node = _Node(
                paths[start][parent_depth:depth],
                depth,
                max(lengths[start:end]),
                min(sizes[start:end]),
                member,
            )
            siblings.append(node)
            if member is None:
                splits = [
                    i + 1 for i in range(start, end - 1) if prefix_lengths[i] == depth
                ]
                stack += [
                    (node.children, *branch, depth)
                    for branch in pairwise([start, *splits, end])
                ]

    def search(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        probe_filter: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching member with the indexes of the probe `sets` whose similarity is at least `threshold`.

        The overlap along an edge is counted once for the whole subtree. A probe is pruned from a subtree as soon as
        too few elements remain on either side to reach the threshold. Before a member's leaf edge is traversed,
        `probe_filter(member, probes)` returns a mask of the remaining probes to keep.
        """
        batch_size = max(_MAX_CELLS // len(self._elements), 1)
        for i in range(0, len(sets), batch_size):
            yield from self._walk(
                sets[i : i + batch_size],
                sizes[i : i + batch_size],
                i,
                threshold,
                probe_filter,
            )

    def _walk(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        batch_offset: int,
        threshold: Fraction,
        probe_filter: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        width = len(self._elements)
        elements = np.concatenate(sets)
        columns = np.searchsorted(self._elements[:-1], elements)
        is_indexed = self._elements[columns] == elements
        rows = np.repeat(np.arange(len(sets)), [len(probe) for probe in sets])[
            is_indexed
        ]
        cells = rows * width + columns[is_indexed]
        row_ends = lengths_to_offsets(np.bincount(rows, minlength=len(sets)))[1:]
        membership = np.zeros(len(sets) * width, bool)
        membership[cells] = True

        # overlap / (a + b - overlap) >= p / q is equivalent to overlap * (p + q) >= (a + b) * p.
        overlap_factor = threshold.numerator + threshold.denominator
        size_factor = threshold.numerator
        stack = [
            (root, np.arange(len(sets)), np.zeros(len(sets), np.int64))
            for root in self._roots
        ]
        while stack:
            node, probes, overlap = stack.pop()
            if node.member is not None:
                keep_mask = probe_filter(node.member, probes + batch_offset)
                probes, overlap = probes[keep_mask], overlap[keep_mask]
            for start in range(0, len(node.edge), _STRIDE):
                if not len(probes):
                    break
                chunk = node.edge[start : start + _STRIDE]
                overlap = overlap + membership[probes[:, None] * width + chunk].sum(
                    axis=1
                )
                probe_remaining = row_ends[probes] - np.searchsorted(
                    cells, probes * width + chunk[-1], "right"
                )
                tree_remaining = (
                    node.longest - node.depth + len(node.edge) - start - len(chunk)
                )
                max_overlap = overlap + np.minimum(probe_remaining, tree_remaining)
                keep_mask = (
                    max_overlap * overlap_factor
                    >= (sizes[probes] + node.smallest) * size_factor
                )
                probes, overlap = probes[keep_mask], overlap[keep_mask]
            if node.member is not None:
                probes = probes[
                    overlap * overlap_factor
                    >= (sizes[probes] + node.smallest) * size_factor
                ]
                if len(probes):
                    yield node.member, probes + batch_offset
            elif len(probes):
                stack += [(child, probes, overlap) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
