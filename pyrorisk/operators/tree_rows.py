"""The training rows that one task holds while extremely randomised trees grow, and the steps of that growth.

One-hot inputs give a row as many slots as there are categories, but it uses one of
them. Slots that many rows use are kept as columns, all others as single entries, so
memory and time follow the entries and not the slots. Every step handles all nodes of a
level at once, and what it returns can be added up over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: A slot used by at least one row in this many is kept as a column.
COMMON_SLOT = 8
#: Values compared with thresholds at once.
CELLS = 1 << 21
#: Two impurities closer than this share of the larger one are equal up to rounding.
ROUNDING = 1e-11
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                                  0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_of(*columns: np.ndarray) -> np.ndarray:
    """The same 64-bit hash as ``F.xxhash64`` of int (int32) and long (int64) columns."""
    h = np.full(1, 42, dtype=np.uint64)
    for column in columns:
        x = np.atleast_1d(column).astype(np.int64).view(np.uint64)
        if np.asarray(column).dtype == np.int32:
            h = (h + _P5 + np.uint64(4)) ^ ((x & np.uint64(0xFFFFFFFF)) * _P1)
            h = _rotated(h, 23) * _P2 + _P3
        else:
            h = (h + _P5 + np.uint64(8)) ^ (_rotated(x * _P2, 31) * _P1)
            h = _rotated(h, 27) * _P1 + _P4
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h = h ^ (h >> np.uint64(32))
    return h.view(np.int64)


def uniform(*columns: np.ndarray) -> np.ndarray:
    """A repeatable draw in [0, 1) for each row of the columns."""
    return (hash_of(*columns) & ((1 << 52) - 1)) / float(1 << 52)


def chunks(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """The batches of a partition in tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


@dataclass
class TreeRows:
    """Rows with their common slots as columns and other entries as (row, slot, value); ``y`` and ``w`` only for training."""

    common: np.ndarray
    columns: np.ndarray
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    y: np.ndarray
    w: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> TreeRows:
        n = table.num_rows
        slots, values = table["slots"].combine_chunks(), table["values"].combine_chunks()
        row = np.repeat(np.arange(n), slots.value_lengths().to_numpy(zero_copy_only=False))
        slot = slots.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        value = values.flatten().to_numpy(zero_copy_only=False)
        found, at, counts = np.unique(slot, return_inverse=True, return_counts=True)
        is_common = counts * COMMON_SLOT >= n
        common, held = found[is_common], is_common[at]
        columns = np.zeros((len(common), n))
        columns[np.searchsorted(common, slot[held]), row[held]] = value[held]
        y, w = (table[c].to_numpy() if c in table.column_names else np.zeros(n) for c in ("y", "w"))
        return cls(common, columns, row[~held], slot[~held], value[~held], y, w)

    def take(self, order: np.ndarray) -> TreeRows:
        """The rows numbered ``order``, in that order."""
        moved = np.full(len(self.y), -1)
        moved[order] = np.arange(len(order))
        row = moved[self.row]
        kept = row >= 0
        return TreeRows(self.common, self.columns[:, order], row[kept], self.slot[kept], self.value[kept], self.y[order], self.w[order])

    def totals(self, at: np.ndarray, nodes: int) -> np.ndarray:
        """Rows, weight and weight of class 1 of each node; ``at`` is the node of each row."""
        return np.array([np.bincount(at, v, nodes) for v in (np.ones(len(at)), self.w, self.w * self.y)])

    def ranges(self, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """node, slot, entries, least and greatest entry of the slots used in each node; ``at`` must ascend."""
        nodes, starts, sizes = np.unique(at, return_index=True, return_counts=True)
        n = len(self.common)
        low, high = (f.reduceat(self.columns, starts, axis=1).ravel() for f in (np.minimum, np.maximum))
        common = np.tile(nodes, n), np.repeat(self.common, len(nodes)), np.tile(sizes, n), low, high
        if not len(self.row):
            return common
        key = (at[self.row] << 32) + self.slot
        order = np.argsort(key, kind="stable")
        key, value = key[order], self.value[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        rare = (key[first] >> 32, key[first] & 0xFFFFFFFF, np.diff(np.append(first, len(key))),
                np.minimum.reduceat(value, first), np.maximum.reduceat(value, first))
        return tuple(np.concatenate(both) for both in zip(common, rare))

    def below(self, at: np.ndarray, totals: np.ndarray, node: np.ndarray, slot: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Rows, weight and weight of class 1 at or below the threshold of each candidate (node, slot, threshold); ``at`` must ascend."""
        weights = np.stack([np.ones(len(at)), self.w, self.w * self.y])
        # Rows without an entry hold a zero; entries on the other side of the threshold than zero correct that.
        found = np.where(threshold >= 0, totals[:, node], 0.0)
        is_common = np.isin(slot, self.common)
        start, end = np.searchsorted(at, node, "left"), np.searchsorted(at, node, "right")
        of = np.flatnonzero(is_common & (end > start))
        found[:, is_common] = 0.0
        for some in np.array_split(of, 1 + (end - start)[of].sum() // CELLS):
            if len(some):
                sizes = (end - start)[some]
                first = np.cumsum(sizes) - sizes
                row = np.arange(sizes.sum()) + np.repeat(start[some] - first, sizes)
                values = self.columns[np.repeat(np.searchsorted(self.common, slot[some]), sizes), row]
                found[:, some] = np.add.reduceat(weights[:, row] * (values <= np.repeat(threshold[some], sizes)), first, axis=1)
        rare = np.flatnonzero(~is_common)
        if len(rare) and len(self.row):
            key = (node[rare] << 32) + slot[rare]
            order = np.argsort(key)
            own = (at[self.row] << 32) + self.slot
            place = np.minimum(np.searchsorted(key, own, sorter=order), len(key) - 1)
            hit = key[order[place]] == own
            of, row = rare[order[place[hit]]], self.row[hit]
            side = (self.value[hit] <= threshold[of]).astype(float) - (threshold[of] >= 0)
            found += [np.bincount(of, side * v[row], len(node)) for v in weights]
        return found

    def above(self, slot: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Whether each row's value in its own ``slot`` is above its own ``threshold``."""
        value = np.zeros(len(slot))
        if len(self.common):
            column = np.minimum(np.searchsorted(self.common, slot), len(self.common) - 1)
            rows = np.flatnonzero(self.common[column] == slot)
            value[rows] = self.columns[column[rows], rows]
        hit = slot[self.row] == self.slot
        value[self.row[hit]] = self.value[hit]
        return value > threshold

    def walk(self, at: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches from the node ``at``; a leaf has no left child (-1)."""
        while (moving := left[at] >= 0).any():
            at = np.where(moving, left[at] + self.above(feature[at], threshold[at]), at)
        return at


def drawn(seed: int, tree: np.ndarray, ids: np.ndarray, sizes: np.ndarray, k: int,
          ranges: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates (node, slot, threshold): per node, its ``k`` varying slots of smallest hash, each with a random threshold."""
    node, slot, entries, low, high = ranges
    some_zero = entries < sizes[node]
    low, high = np.where(some_zero, np.minimum(low, 0), low), np.where(some_zero, np.maximum(high, 0), high)
    varying = np.flatnonzero(high > low)
    node, slot, low, high = node[varying], slot[varying].astype(np.int32), low[varying], high[varying]
    order = np.lexsort((slot, hash_of(np.int32(seed), tree[node], ids[node], slot), node))
    order = order[np.arange(len(order)) - np.searchsorted(node[order], node[order]) < k]
    node, slot, low, high = node[order], slot[order], low[order], high[order]
    return node, slot.astype(np.int64), low + uniform(np.int32(seed + 1), tree[node], ids[node], slot) * (high - low)


def mixed(totals: np.ndarray) -> np.ndarray:
    """Whether each node holds both classes."""
    return np.minimum(totals[2], totals[1] - totals[2]) > 1e-12 * totals[1]


def best_candidates(node: np.ndarray, below: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The position of each split node's best candidate: least weighted Gini impurity of the children, the first if equal."""
    rows, weight, ones = below
    rest, rest_weight, rest_ones = totals[:, node] - below
    valid = np.flatnonzero((rows > 0) & (rest > 0) & (weight > 0) & (rest_weight > 0) & mixed(totals)[node])
    node = node[valid]
    impurity = (ones * (weight - ones))[valid] / weight[valid] + (rest_ones * (rest_weight - rest_ones))[valid] / rest_weight[valid]
    nodes, first = np.unique(node, return_index=True)
    if not len(nodes):
        return valid
    least = np.minimum.reduceat(impurity, first)
    good = np.flatnonzero(impurity <= np.repeat(least + ROUNDING * totals[1][nodes], np.diff(np.append(first, len(node)))))
    return valid[good[np.unique(node[good], return_index=True)[1]]]


def children(ids: np.ndarray) -> np.ndarray:
    """Ids of the left and right child of each node, in turn."""
    return hash_of(np.repeat(ids, 2), np.tile(np.array([0, 1], dtype=np.int32), len(ids)))


def grow(rows: TreeRows, tree: int, root: int, k: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature, threshold, left child (the right one follows it; -1 in leaves) and class-1 share of every node below ``root``."""
    ids, at = np.array([root], dtype=np.int64), np.zeros(len(rows.y), dtype=np.int64)
    levels, count = [], 1
    while len(ids):
        totals = rows.totals(at, len(ids))
        level = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids)), np.full(len(ids), -1), totals[2] / totals[1]
        levels.append(level)
        if not mixed(totals).any():
            break
        node, slot, threshold = drawn(seed, np.full(len(ids), tree, dtype=np.int32), ids, totals[0], k, rows.ranges(at))
        best = best_candidates(node, rows.below(at, totals, node, slot, threshold), totals)
        split = node[best]
        level[0][split], level[1][split], level[2][split] = slot[best], threshold[best], count + 2 * np.arange(len(split))
        child = level[2][at] - count + rows.above(level[0][at], level[1][at])
        moving = np.flatnonzero(level[2][at] >= 0)
        order = moving[np.argsort(child[moving], kind="stable")]
        rows, at, ids = rows.take(order), child[order], children(ids[split]) if len(split) else ids[:0]
        count += 2 * len(split)
    return tuple(np.concatenate(part) for part in zip(*levels))
