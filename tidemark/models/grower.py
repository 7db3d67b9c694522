"""Grow one decision tree on binned features and weighted rows.

A tree is grown level by level from histograms of each open node. Deeper limits cut
a grown tree back instead of growing it again: a depth limit, a least number of rows
to split and a greatest number of leaves (best splits first) each keep a top part of
the same tree, so one tree scores every value of such a limit.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

BINS = 32
_LEAST_GAIN = 1e-9
_JOINT_PATTERNS = 64


@dataclass
class Cuts:
    """Every cut that parts the rows, for trees that use all features; shared by the trees of a fit.

    Neighbouring features that together take few patterns are counted together: the
    weight of each pattern gives the weight below every cut of those features.
    """
    feature: np.ndarray
    cut: np.ndarray
    groups: list         # per group the pattern of every row, and by pattern which cuts it lies below

    @staticmethod
    def of(bins: np.ndarray) -> "Cuts":
        features, groups = [[]], []
        code = np.zeros(len(bins), np.int64)
        for i in range(bins.shape[1]):
            joint = np.unique(code * BINS + bins[:, i], return_inverse=True)[1].ravel()
            if features[-1] and joint.max(initial=0) >= _JOINT_PATTERNS:
                groups.append(code)
                features.append([])
                joint = np.unique(bins[:, i], return_inverse=True)[1].ravel()
            features[-1].append(i)
            code = joint
        groups.append(code)
        pairs, masks = [], []
        for members, code in zip(features, groups):
            cuts = [(i, c) for i in members for c in np.unique(bins[:, i])[:-1]]
            first = bins[np.unique(code, return_index=True)[1]]
            masks.append(np.array([first[:, i] <= c for i, c in cuts], float).reshape(len(cuts), len(first)).T)
            pairs += cuts
        feature, cut = np.array(pairs, np.int64).reshape(-1, 2).T
        return Cuts(feature, cut, list(zip(groups, masks)))

    def below(self, live: np.ndarray, slot: np.ndarray, k: int, value: np.ndarray) -> np.ndarray:
        """Sum of ``value`` below every cut, for each of ``k`` nodes."""
        return np.hstack([np.bincount(slot * len(mask) + code[live], value, k * len(mask)).reshape(k, -1) @ mask
                          for code, mask in self.groups])

    def below_children(self, live: np.ndarray, slot: np.ndarray, wanted: np.ndarray, parents: list, values: list) -> list:
        """Sums below every cut for the wanted children of split nodes.

        Children lie in pairs. Only the child with fewer rows is added up; its sibling
        has the rest of the parent's sums."""
        pairs = wanted.reshape(-1, 2).any(1)
        used = pairs[slot >> 1]
        live, pair, right = live[used], (np.cumsum(pairs) - 1)[slot[used] >> 1], slot[used] & 1
        k = int(pairs.sum())
        fewer = np.bincount(2 * pair + right, minlength=2 * k).reshape(k, 2).argmin(1)
        mine = right == fewer[pair]
        live, pair, each, out = live[mine], pair[mine], np.arange(k), []
        for parent, value in zip(parents, values):
            sums = np.empty((k, 2, len(self.cut)))
            sums[each, fewer] = self.below(live, pair, k, value[live])
            sums[each, 1 - fewer] = parent[pairs] - sums[each, fewer]
            out.append(sums.reshape(2 * k, -1)[wanted[np.repeat(pairs, 2)]])
        return out


@dataclass
class Tree:
    """Nodes in level order; ``left`` is 0 at a leaf, and the right child follows the left one."""
    feature: np.ndarray
    cut: np.ndarray      # rows whose bin is above it go right
    left: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    weight: np.ndarray
    total: np.ndarray    # weighted sum of the target
    gain: np.ndarray


def _purity(weight: np.ndarray, total: np.ndarray, criterion: str) -> np.ndarray:
    weight = np.maximum(weight, 1e-12)
    if criterion != "entropy":
        return total * total / weight
    rest = np.maximum(weight - total, 0)
    return total * np.log(np.maximum(total, 1e-12) / weight) + rest * np.log(np.maximum(rest, 1e-12) / weight)


def grow(bins: np.ndarray, target: np.ndarray, weight: np.ndarray, rng: np.random.Generator | None = None,
         criterion: str = "gini", features: int | None = None, max_depth: int | None = None,
         min_split: float = 2, min_leaf: float = 1, cuts: Cuts | None = None) -> tuple[Tree, np.ndarray]:
    """The tree and the leaf of every row; rows of weight 0 only follow the splits.

    ``features`` are drawn for each node (None: all). ``cuts`` of the same bins stand
    for all features and make growing faster. Gini impurity and squared error choose the same
    splits; entropy needs a target of 0 and 1.
    """
    n, width = bins.shape
    drawn = width if features is None else min(features, width)
    aimed = weight * target
    at, live, slot = np.zeros(n, np.int64), np.arange(n), np.zeros(n, np.int64)
    front = np.zeros(1, np.int64)
    w, s = np.array([[weight.sum()], [aimed.sum()]], float)
    made = [[np.zeros(1, np.int64), np.zeros(1, np.int64), w, s]]     # parent, depth, weight, total
    splits, size, depth = [], 1, 0
    while len(front) and (max_depth is None or depth < max_depth):
        k = len(front)
        every = np.arange(k)
        if cuts is not None:
            wl, sl = (cuts.below_children(*above, [weight, aimed]) if depth
                      else [cuts.below(live, slot, k, value) for value in (weight, aimed)])
        else:
            chosen = (np.broadcast_to(np.arange(width), (k, width)) if drawn == width
                      else rng.random((k, width)).argpartition(drawn - 1, axis=1)[:, :drawn])
            place = ((slot[:, None] * drawn + np.arange(drawn)) * BINS + bins[live[:, None], chosen[slot]]).ravel()
            wl, sl = (np.bincount(place, np.repeat(value, drawn), k * drawn * BINS).reshape(k, drawn, BINS).cumsum(2)[:, :, :-1]
                      .reshape(k, -1) for value in (weight[live], aimed[live]))
        wr, sr = w[:, None] - wl, s[:, None] - sl
        gain = _purity(wl, sl, criterion) + _purity(wr, sr, criterion) - _purity(w, s, criterion)[:, None]
        gain[np.minimum(wl, wr) < min_leaf] = -1
        best = gain.argmax(1)
        if cuts is not None:
            feature, cut = cuts.feature[best], cuts.cut[best]
        else:
            which, cut = np.divmod(best, BINS - 1)
            feature = chosen[every, which]
        gains = gain[every, best]
        split = (gains > _LEAST_GAIN) & (w >= min_split)
        if not split.any():
            break
        parents, rank = front[split], np.cumsum(split) - 1
        left = size + 2 * np.arange(len(parents))
        splits.append((parents, feature[split], cut[split], left, gains[split]))

        def children(value, lower):
            low = lower[every, best][split]
            return np.column_stack([low, value[split] - low]).ravel()

        w, s = children(w, wl), children(s, sl)
        depth += 1
        made.append([np.repeat(parents, 2), np.full(len(w), depth), w, s])
        go = split[slot]
        live, slot = live[go], slot[go]
        slot = 2 * rank[slot] + (bins[live, feature[slot]] > cut[slot])
        at[live] = size + slot
        front = size + np.arange(len(w))
        size += len(w)
        open_ = (w >= min_split) & (np.bincount(slot, minlength=len(w)) > 1)
        if rng is not None:      # a classifier's pure nodes are done
            open_ &= (s > _LEAST_GAIN) & (w - s > _LEAST_GAIN)
        if cuts is not None:
            above = live, slot, open_, [wl[split], sl[split]]
        go, rank = open_[slot], np.cumsum(open_) - 1
        live, slot, front, w, s = live[go], rank[slot[go]], front[open_], w[open_], s[open_]
    parent, level, weights, totals = (np.concatenate(x) for x in zip(*made))
    tree = Tree(*(np.zeros(size, np.int64) for _ in range(3)), parent, level, weights, totals, np.zeros(size))
    for nodes, feature, cut, left, gains in splits:
        tree.feature[nodes], tree.cut[nodes], tree.left[nodes], tree.gain[nodes] = feature, cut, left, gains
    return tree, at


def best_splits(tree: Tree, leaves: int, within: np.ndarray) -> np.ndarray:
    """Which nodes stay split in the tree of at most ``leaves`` leaves, taking the largest gain first."""
    keep = np.zeros(len(tree.left), bool)
    heap = [(-tree.gain[0], 0)]
    left = leaves - 1
    while heap and left > 0:
        _, node = heapq.heappop(heap)
        if tree.left[node] and within[node]:
            keep[node] = True
            left -= 1
            for child in (tree.left[node], tree.left[node] + 1):
                heapq.heappush(heap, (-tree.gain[child], int(child)))
    return keep


def cut_back(tree: Tree, max_depth: int | None = None, min_split: float | None = None,
             max_leaves: int | None = None) -> np.ndarray:
    """For every node, the node that takes its rows once the tree keeps these limits."""
    keep = tree.left > 0
    if max_depth is not None:
        keep &= tree.depth < max_depth
    if min_split is not None:
        keep &= tree.weight >= min_split
    if max_leaves is not None:
        keep = best_splits(tree, max_leaves, keep)
    ends = np.arange(len(keep))
    starts = np.searchsorted(tree.depth, np.arange(1, tree.depth[-1] + 2))
    for a, b in zip(starts, starts[1:]):
        parent = tree.parent[a:b]
        ends[a:b] = np.where((ends[parent] == parent) & keep[parent], ends[a:b], ends[parent])
    return ends


def packed(tree: Tree, ends: np.ndarray, value: np.ndarray) -> tuple[bytes, ...]:
    """Feature, cut, left child and value of the nodes that stay when a tree is cut back to ``ends``."""
    stays = ends == np.arange(len(ends))
    kept, place = np.flatnonzero(stays), np.cumsum(stays) - 1
    split = (tree.left[kept] > 0) & stays[tree.left[kept]]
    left = np.where(split, place[tree.left[kept]], 0)
    return (tree.feature[kept].astype(np.int32).tobytes(), tree.cut[kept].astype(np.uint8).tobytes(),
            left.astype(np.int32).tobytes(), value[kept].astype(np.float32).tobytes())


def unpacked(parts) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(part, kind) for part, kind in zip(parts, (np.int32, np.uint8, np.int32, np.float32)))


def tree_value(tree: tuple, bins: np.ndarray) -> np.ndarray:
    """An unpacked tree's value for every binned row."""
    feature, cut, left, value = tree
    node, live = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(live := live[left[node[live]] > 0]):
        at = node[live]
        node[live] = left[at] + (bins[live, feature[at]] > cut[at])
    return value[node]
