"""Weighted acyclic automata that map sequences of words to their counts.

A word is a 64-bit hash. An automaton reads a sequence word by word; the weight
of the arc it ends on is the number of times the sequence was seen, as the
beginning of any sequence put in. Arcs are stored by depth, those of one state
side by side and sorted by word, so that whole tables of sequences are built,
united and looked up at once. Sequences are rows of a matrix, filled up with 0.
"""

from __future__ import annotations

import numpy as np


def summed(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in sorted order with the sums of their counts."""
    order = np.lexsort(paths.T[::-1])
    paths, counts = paths[order], counts[order]
    new = np.ones(len(paths), bool)
    new[1:] = (paths[1:] != paths[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    return paths[first], np.add.reduceat(counts, first) if len(first) else counts


class Transducer:
    """``labels[d]``, ``weights[d]`` and ``ends[d]`` (arcs in sequences that
    stop there) of all arcs at depth d; ``below[d]`` counts the arcs that follow
    each of them."""

    def __init__(self, labels: list, weights: list, ends: list, below: list):
        self.labels, self.weights, self.ends, self.below = labels, weights, ends, below
        self.first = [np.concatenate([[0], np.cumsum(b)]) for b in below]

    @classmethod
    def of_sorted(cls, paths: np.ndarray, counts: np.ndarray) -> Transducer:
        """From distinct sorted sequences: each adds the arcs that its
        predecessor has not passed."""
        labels, weights, ends, below = [], [], [], []
        new = np.zeros(len(paths), bool)
        new[:1] = True
        above = None
        lengths = (paths != 0).sum(axis=1)
        for d in range(paths.shape[1]):
            new[1:] |= paths[1:, d] != paths[:-1, d]
            inside = lengths > d
            at = np.flatnonzero(new & inside)
            arc = np.cumsum(new & inside) - 1  # the arc that each sequence passes here
            labels.append(paths[at, d])
            weights.append(np.bincount(arc[inside], counts[inside], len(at)).astype(np.int64))
            ends.append(np.bincount(arc[lengths == d + 1], counts[lengths == d + 1], len(at)).astype(np.int64))
            if above is not None:
                below.append(np.bincount(above[at], minlength=len(labels[-2])))
            above = arc
        return cls(labels, weights, ends, below)

    def sequences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row for every arc: the sequence up to it, its weight, and how many
        sequences stop there."""
        rows, path = [], np.empty((1, 0), np.uint64)
        repeats = [np.array([len(self.labels[0])]), *self.below]
        for labels, times in zip(self.labels, repeats, strict=True):
            path = np.column_stack([np.repeat(path, times, axis=0), labels])
            rows.append(np.pad(path, ((0, 0), (0, len(self.labels) - path.shape[1]))))
        return np.concatenate(rows), np.concatenate(self.weights), np.concatenate(self.ends)

    def union(self, other: Transducer) -> Transducer:
        """Reads what either one reads; weights add up."""
        paths, _, ends = map(np.concatenate, zip(self.sequences(), other.sequences(), strict=True))
        return Transducer.of_sorted(*summed(paths[ends > 0], ends[ends > 0]))

    def compose(self, paths: np.ndarray) -> np.ndarray:
        """The weight at the end of every given sequence; 0 if unknown."""
        weights = np.zeros(len(paths), np.int64)
        rows = np.flatnonzero(paths[:, 0] != 0)
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.labels[0]))
        for d, labels in enumerate(self.labels):
            wanted, stop = paths[rows, d], high.copy()
            while (low < high).any():  # all binary searches at once
                middle = (low + high) // 2
                right = (low < high) & (labels[np.minimum(middle, len(labels) - 1)] < wanted)
                low, high = np.where(right, middle + 1, low), np.where(right, high, np.maximum(low, np.minimum(high, middle)))
            known = low < stop
            known[known] = labels[low[known]] == wanted[known]
            weights[rows[~known]] = 0
            rows, arcs = rows[known], low[known]
            weights[rows] = self.weights[d][arcs]
            if d + 1 == len(self.labels):
                break
            further = paths[rows, d + 1] != 0
            rows, arcs = rows[further], arcs[further]
            low, high = self.first[d][arcs], self.first[d][arcs + 1]
        return weights

    def to_bytes(self) -> tuple[int, bytes, bytes, bytes]:
        """The number of first arcs, then labels, ends and followers of all."""
        ends, below = np.concatenate(self.ends), np.concatenate([*self.below, np.empty(0, np.int64)])
        return len(self.labels[0]), np.concatenate(self.labels).tobytes(), ends.tobytes(), below.astype(np.uint32).tobytes()

    @classmethod
    def from_bytes(cls, arcs: int, labels: bytes, ends: bytes, below: bytes, depth: int) -> Transducer:
        flat = np.frombuffer(labels, np.uint64), np.frombuffer(ends, np.int64)
        followers = np.frombuffer(below, np.uint32).astype(np.int64)
        parts: tuple[list, list] = ([], [])
        counts, at = [], 0
        for d in range(depth):
            for part, values in zip(parts, flat, strict=True):
                part.append(values[at : at + arcs])
            if d + 1 < depth:
                counts.append(followers[at : at + arcs])
                at, arcs = at + arcs, int(counts[-1].sum())
        weights = [parts[1][-1]]
        for d in range(depth - 2, -1, -1):
            sums = np.concatenate([[0], np.cumsum(weights[0])])[np.concatenate([[0], np.cumsum(counts[d])])]
            weights.insert(0, parts[1][d] + np.diff(sums))
        return cls(parts[0], weights, parts[1], counts)
