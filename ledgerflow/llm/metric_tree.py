"""Metric trees over integer points, built from the middle, for exact nearest-entry search.

A tree of balls is built around *anchors*.  Each new anchor is the point
farthest from its own anchor within the widest ball, and takes over the points
that are closer to it; a point closer to its old anchor than half the distance
between the two cannot be, and is not looked at.  About ``sqrt(n)`` anchors are
then joined pairwise upwards, the tightest pair first, and split further
downwards.  Every ball keeps the number and the sum of its points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 96
#: Bounds on distances are loosened by this share, far more than floating-point errors make up.
SLACK = 1e-9


@dataclass
class MetricTree:
    """Balls over points that are stored so that each ball covers consecutive ones.

    ``order`` gives each stored point's place in the input.  Ball ``b`` covers
    ``points[begin[b]:end[b]]`` and has two ``children`` or (-1, -1).
    """

    order: np.ndarray
    points: np.ndarray
    root: int
    begin: np.ndarray
    end: np.ndarray
    children: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def _anchors(points: np.ndarray, wanted: int) -> list[np.ndarray]:
    """Rows of ``points`` grouped around up to ``wanted`` anchors, in groups that are not empty."""
    pivots, owner = [points[0]], np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(pivots) < wanted:
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        pivot, new = points[far], len(pivots)
        apart = np.sqrt(((np.array(pivots) - pivot) ** 2).sum(axis=1))
        near = np.flatnonzero(2 * distance * (1 + SLACK) >= apart[owner])
        found = np.sqrt(((points[near] - pivot) ** 2).sum(axis=1))
        closer = found < distance[near]
        owner[near[closer]], distance[near[closer]] = new, found[closer]
        pivots.append(pivot)
    by, size = np.argsort(owner, kind="stable"), np.bincount(owner, minlength=len(pivots))
    return [rows for rows in np.split(by, np.cumsum(size)[:-1]) if len(rows)]


class _Builder:
    def __init__(self, points: np.ndarray):
        self.points = points
        self.balls: list[tuple[int, int, np.ndarray, float, int]] = []  # left, right, center, radius, count
        self.leaves: dict[int, np.ndarray] = {}

    def _add(self, left: int, right: int, center: np.ndarray, radius: float, count: int) -> int:
        self.balls.append((left, right, center, radius, count))
        return len(self.balls) - 1

    def build(self, rows: np.ndarray) -> int:
        """The ball over ``rows``, with all balls below it."""
        points = self.points[rows]
        groups = _anchors(points, math.isqrt(len(rows)) + 1) if len(rows) > LEAF_POINTS else []
        if len(groups) < 2:
            center = points.mean(axis=0)
            radius = math.sqrt(((points - center) ** 2).sum(axis=1).max())
            leaf = self._add(-1, -1, center, radius * (1 + SLACK), len(rows))
            self.leaves[leaf] = rows
            return leaf
        return self._join([self.build(rows[group]) for group in groups])

    def _join(self, nodes: list[int]) -> int:
        """Join balls pairwise until one is left, always the two that fit the smallest ball."""
        nodes = list(nodes)
        center = np.array([self.balls[b][2] for b in nodes])
        radius = np.array([self.balls[b][3] for b in nodes])
        width = lambda i: np.sqrt(((center - center[i]) ** 2).sum(axis=1)) + radius + radius[i]
        cost = np.array([width(i) for i in range(len(nodes))])
        np.fill_diagonal(cost, np.inf)
        last = 0
        for _ in range(len(nodes) - 1):
            i, j = divmod(int(cost.argmin()), len(nodes))
            n_i, n_j = self.balls[nodes[i]][4], self.balls[nodes[j]][4]
            middle = (center[i] * n_i + center[j] * n_j) / (n_i + n_j)
            reach = max(math.sqrt(((middle - center[x]) ** 2).sum()) + radius[x] for x in (i, j))
            last = self._add(nodes[i], nodes[j], middle, reach * (1 + SLACK), n_i + n_j)
            nodes[i], center[i], radius[i] = last, middle, reach * (1 + SLACK)
            gone = np.isinf(cost[i])
            cost[j, :] = cost[:, j] = np.inf
            fresh = width(i)
            fresh[gone] = np.inf
            fresh[j] = np.inf
            cost[i, :] = cost[:, i] = fresh
        return last


def build_tree(points: np.ndarray) -> MetricTree:
    """The tree of a table of integer points, one a row and at least one."""
    builder = _Builder(points.astype(np.float64))
    root = builder.build(np.arange(len(points)))
    n = len(builder.balls)
    begin, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    order, filled, stack = [], 0, [root]
    while stack:  # children follow their ball, the left one first
        ball = stack.pop()
        left, right, *_, count = builder.balls[ball]
        begin[ball] = filled
        end[ball] = filled + count
        if left < 0:
            order.append(builder.leaves[ball])
            filled += count
        else:
            stack += [right, left]
    order = np.concatenate(order)
    stored = points[order]
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(stored, axis=0, dtype=np.int64)])
    left, right, center, radius, _ = (np.array(x) for x in zip(*builder.balls))
    return MetricTree(order, stored, root, begin, end, np.stack([left, right], axis=1), center, radius, sums[end] - sums[begin])


def nearest_entries(tree: MetricTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest row of ``entries`` for every point, ties to the first one.

    Starts with all entries at the root.  A ball drops those that are farther
    than some other entry from wherever one stands in it, and leaves the rest to
    its children.  A ball with one entry left belongs to it whole, and its
    points are not looked at.

    Returns the entry of each stored point, and for each entry the number and
    the sum of its points.
    """
    entry = np.zeros(len(tree.points), np.int64)
    count, total = np.zeros(len(entries), np.int64), np.zeros((len(entries), tree.points.shape[1]), np.int64)
    exact = entries.astype(np.float64)
    apart = np.sqrt(((exact[:, None] - exact[None]) ** 2).sum(axis=2))
    balls, open_ = np.array([tree.root]), np.ones((1, len(entries)), bool)
    while len(balls):
        square = ((tree.center[balls][:, None] - exact[None]) ** 2).sum(axis=2)
        best = np.where(open_, square, np.inf).argmin(axis=1)
        least = square[np.arange(len(balls)), best][:, None]
        # The most by which the best entry can be farther than another anywhere in the ball.
        worst = least - square + 2 * tree.radius[balls][:, None] * apart[best]
        open_ &= worst >= -SLACK * (least + square + 1)
        whole = open_.sum(axis=1) == 1
        for ball, owner in zip(balls[whole], best[whole]):
            entry[tree.begin[ball] : tree.end[ball]] = owner
            count[owner] += tree.end[ball] - tree.begin[ball]
            total[owner] += tree.total[ball]
        leaf = ~whole & (tree.children[balls, 0] < 0)
        for ball, candidates in zip(balls[leaf], open_[leaf]):
            among = np.flatnonzero(candidates)
            points = tree.points[tree.begin[ball] : tree.end[ball]]
            found = among[((points[:, None] - entries[among][None]) ** 2).sum(axis=2).argmin(axis=1)]
            entry[tree.begin[ball] : tree.end[ball]] = found
            count += np.bincount(found, minlength=len(entries))
            np.add.at(total, found, points)
        inner = ~whole & ~leaf
        balls, open_ = tree.children[balls[inner]].ravel(), np.repeat(open_[inner], 2, axis=0)
    return entry, count, total
