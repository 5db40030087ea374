"""Cover trees over unit vectors, and the traversal of two trees that finds all close pairs.

Level by level the points are covered by balls of half the radius; the last level holds the points
themselves. Two nodes are compared by the distance of their centres and by how far their members reach:
they are dropped if no members can be close, taken whole if all members must be, and opened otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MARGIN = 1e-9
#: Covers the rounding of products in single precision; pairs are decided in double precision.
ROUNDING = 1e-4
CHUNK = 200_000


@dataclass
class Level:
    """Nodes of one level: members begin:end (in tree order), how far they reach, and their children."""

    begin: np.ndarray
    end: np.ndarray
    reach: np.ndarray
    child_begin: np.ndarray
    child_end: np.ndarray


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """The ball of each point, when every point that no ball holds yet begins a new one."""
    near, ball, count = 1 - radius * radius / 2, np.full(len(points), -1), 0
    points = points.astype(np.float32)
    while True:
        open_ = np.flatnonzero(ball < 0)
        if not len(open_):
            return ball
        first = open_[:256]
        held = points[first] @ points[open_].T >= near
        alone = np.count_nonzero(held, axis=1) <= 1
        ball[first[alone]] = count + np.arange(alone.sum())
        count += int(alone.sum())
        for row in np.flatnonzero(~alone):
            if ball[first[row]] < 0:
                own = open_[held[row]]
                ball[own[ball[own] < 0]] = count
                ball[first[row]] = count
                count += 1


class CoverTree:
    """`order` lists the points so that the members of every node stand together."""

    def __init__(self, points: np.ndarray, radius: float, levels: int = 4) -> None:
        order, cuts = np.arange(len(points)), np.array([0, len(points)])
        self.levels: list[Level] = []
        bounds = [cuts]
        for depth in range(levels):
            balls = np.zeros(len(points), dtype=np.int64)
            for begin, end in zip(cuts, cuts[1:]):
                if end - begin > 1:
                    ball = _cover(points[order[begin:end]], radius / 2**depth)
                    rank = np.argsort(ball, kind="stable")
                    order[begin:end], balls[begin:end] = order[begin:end][rank], ball[rank]
            new = np.flatnonzero(balls[1:] != balls[:-1]) + 1
            cuts = np.union1d(cuts, new)
            bounds.append(cuts)
        bounds.append(np.arange(len(points) + 1))
        self.order, self.points = order, points[order]
        for cuts, below in zip(bounds, [*bounds[1:], bounds[-1]]):
            begin, end = cuts[:-1], cuts[1:]
            centre = np.repeat(begin, end - begin)
            apart = distance(np.einsum("ij,ij->i", self.points, self.points[centre]))
            apart[begin] = 0
            self.levels.append(Level(begin, end, np.maximum.reduceat(apart, begin), np.searchsorted(below, begin), np.searchsorted(below, end)))


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _open(pairs: tuple[np.ndarray, np.ndarray], a: Level, b: Level, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children; within one tree each pair once."""
    left, right = pairs
    wide = b.child_end[right] - b.child_begin[right]
    total = (a.child_end[left] - a.child_begin[left]) * wide
    at = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
    wide = np.repeat(wide, total)
    one, two = np.repeat(a.child_begin[left], total) + at // wide, np.repeat(b.child_begin[right], total) + at % wide
    return (one[one <= two], two[one <= two]) if same else (one, two)


def close_pairs(a: CoverTree, b: CoverTree, threshold: float):
    """Yield groups of pairs with a cosine of at least `threshold`, as node ranges in tree order.

    Each group is four arrays: members begin:end of `a` and begin:end of `b`; all members of one are close
    to all of the other. If `a` is `b`, each pair comes once, and a range may be paired with itself.
    """
    radius, same = float(np.sqrt(2 - 2 * threshold)), a is b
    waiting = [(0, (np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)))]
    while waiting:
        depth, (left, right) = waiting.pop()
        x, y = a.levels[depth], b.levels[depth]
        cosine = np.einsum("ij,ij->i", a.points[x.begin[left]], b.points[y.begin[right]])
        if depth == len(a.levels) - 1:
            sure, maybe = cosine >= threshold, np.zeros(len(left), dtype=bool)
            if same:
                sure &= left != right
        else:
            apart, reach = distance(cosine), x.reach[left] + y.reach[right]
            sure, maybe = apart + reach <= radius - MARGIN, apart - reach <= radius + MARGIN
        if sure.any():
            yield x.begin[left[sure]], x.end[left[sure]], y.begin[right[sure]], y.end[right[sure]]
        left, right = left[maybe & ~sure], right[maybe & ~sure]
        if not len(left):
            continue
        children = (x.child_end[left] - x.child_begin[left]) * (y.child_end[right] - y.child_begin[right])
        if len(left) == 1 and children[0] > CHUNK:
            waiting += [(depth + 1, pairs) for pairs in _wide(a, b, depth, int(left[0]), int(right[0]), radius, same)]
            continue
        part = np.cumsum(children) // CHUNK
        for cut in np.split(np.arange(len(left)), np.flatnonzero(part[1:] != part[:-1]) + 1):
            waiting.append((depth + 1, _open((left[cut], right[cut]), x, y, same)))


def _wide(a: CoverTree, b: CoverTree, depth: int, left: int, right: int, radius: float, same: bool):
    """The children of two very wide nodes: a matrix product leaves only pairs that may be close.

    Members may be close if cosine + (radius + reach + other reach)^2 / 2 >= 1. With the terms of the
    square as further coordinates this is one product of rows, rounded to single precision.
    """
    x, y, u, v = a.levels[depth], b.levels[depth], a.levels[depth + 1], b.levels[depth + 1]
    two = np.arange(y.child_begin[right], y.child_end[right])
    reach = v.reach[two]
    others = np.column_stack([b.points[v.begin[two]], reach, np.ones(len(two)), reach**2 / 2]).astype(np.float32)
    for begin in range(x.child_begin[left], x.child_end[left], 512):
        one = np.arange(begin, min(begin + 512, x.child_end[left]))
        reach = radius + u.reach[one]
        rows = np.column_stack([a.points[u.begin[one]], reach, reach**2 / 2, np.ones(len(one))]).astype(np.float32)
        i, j = np.nonzero(rows @ others.T >= 1 - ROUNDING)
        if same:
            i, j = i[one[i] <= two[j]], j[one[i] <= two[j]]
        if len(i):
            yield one[i], two[j]
