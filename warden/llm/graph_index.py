"""A directed nearest-neighbour graph over one shard of vectors, and beam search on it.

Distances are Euclidean after one more coordinate has lifted all vectors to the
same length, so that the nearest vector is the one with the largest inner
product. Searches run for many queries at a time.
"""

from __future__ import annotations

import numpy as np


def lifted(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that gives all of them the largest norm."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.concatenate([vectors, extra[:, None]], axis=1).astype(np.float32)


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int, width: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """Nodes met by greedy search, nearest first: (queries, beam) node numbers and inner products.

    Each step expands the `width` nearest nodes of every beam that were not yet
    expanded, and ends when no beam has any. -1 fills beams that found less.
    """
    n, count = len(points), len(queries)
    seen = np.zeros((count, n + 1), dtype=bool)
    seen[:, n] = True
    nodes = np.full((count, beam), n, dtype=np.int32)
    score = np.full((count, beam), -np.inf, dtype=np.float32)
    fresh = np.zeros((count, beam), dtype=bool)
    first = starts[:beam]
    nodes[:, : len(first)] = first
    score[:, : len(first)] = queries @ points[first].T
    fresh[:, : len(first)] = True
    seen[:, first] = True
    order = np.argsort(-score, axis=1)
    nodes, score = np.take_along_axis(nodes, order, 1), np.take_along_axis(score, order, 1)
    fresh = np.take_along_axis(fresh, order, 1)
    live = np.arange(count)
    while len(live):
        open_ = fresh[live]
        rank = np.cumsum(open_, axis=1)
        chosen = open_ & (rank <= width)
        fresh[live] = open_ & ~chosen
        row, column = np.nonzero(chosen)
        near = edges[nodes[live[row], column]]
        owner = np.repeat(live[row], near.shape[1])
        near = near.ravel()
        near = np.where(near < 0, n, near)
        new = ~seen[owner, near]
        owner, near = owner[new], near[new]
        pair = np.unique(owner.astype(np.int64) * (n + 1) + near)  # two expanded nodes may share a neighbour
        owner, near = pair // (n + 1), (pair % (n + 1)).astype(np.int32)
        seen[owner, near] = True
        found = np.einsum("ij,ij->i", queries[owner], points[near])
        good = found > score[owner, -1]
        owner, near, found = owner[good], near[good], found[good]
        if len(owner):
            touched, begin, size = np.unique(owner, return_index=True, return_counts=True)
            slot = np.arange(len(owner)) - np.repeat(begin, size)
            row = np.repeat(np.arange(len(touched)), size)
            wide = beam + int(size.max())
            all_score = np.full((len(touched), wide), -np.inf, dtype=np.float32)
            all_nodes = np.full((len(touched), wide), n, dtype=np.int32)
            all_fresh = np.zeros((len(touched), wide), dtype=bool)
            all_score[:, :beam], all_nodes[:, :beam], all_fresh[:, :beam] = score[touched], nodes[touched], fresh[touched]
            all_score[row, beam + slot], all_nodes[row, beam + slot], all_fresh[row, beam + slot] = found, near, True
            order = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            score[touched] = np.take_along_axis(all_score, order, 1)
            nodes[touched] = np.take_along_axis(all_nodes, order, 1)
            fresh[touched] = np.take_along_axis(all_fresh, order, 1)
        live = live[fresh[live].any(axis=1)]
    return np.where(nodes == n, -1, nodes), score


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """For each owner, up to `degree` diverse candidates, the nearest first.

    A kept neighbour removes the candidates that are `relax` times nearer to it
    than to the owner. -1 marks an empty place.
    """
    valid = (candidates >= 0) & (candidates != owners[:, None])
    there = points[candidates]
    mine = points[owners]
    norm = np.einsum("ij,ij->i", points, points)
    far = norm[owners][:, None] + norm[candidates] - 2 * np.einsum("nd,ncd->nc", mine, there)
    far = np.where(valid, np.maximum(far, 0), np.inf)
    between = norm[candidates][:, :, None] + norm[candidates][:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    out = np.full((len(owners), degree), -1, dtype=np.int32)
    rows = np.arange(len(owners))
    for place in range(degree):
        best = np.argmin(far, axis=1)
        has = np.isfinite(far[rows, best])
        if not has.any():
            break
        out[has, place] = candidates[rows, best][has]
        covered = relax * relax * between[rows, best] <= far
        far[covered] = np.inf
        far[rows, best] = np.inf
    return out


def entry_points(points: np.ndarray, count: int = 8) -> np.ndarray:
    """The node nearest to the mean, and others spread over the shard."""
    middle = int(np.argmax(points @ points.mean(axis=0)))
    return np.unique(np.append(np.linspace(0, len(points) - 1, min(count, len(points))).astype(np.int64), middle))


def build_graph(points: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, batch: int = 1024) -> np.ndarray:
    """Insert the points in growing batches: greedy searches on the graph so far
    propose neighbours, robust pruning keeps diverse ones, and each chosen
    neighbour gets an edge back, pruned again where it has too many."""
    n = len(points)
    edges = np.full((n, degree), -1, dtype=np.int32)
    done = min(n, 2 * degree)
    first = np.arange(done)
    edges[:done] = robust_prune(points, first, np.tile(first, (done, 1)), degree, relax)
    while done < n:
        new = np.arange(done, min(n, done + min(batch, done)))
        starts = np.unique(np.linspace(0, done - 1, 8).astype(np.int64))
        near, _ = beam_search(points[: new[-1] + 1], edges[: new[-1] + 1], points[new], starts, beam)
        peers = np.argsort(-(points[new] @ points[new].T), axis=1)[:, 1 : 1 + degree // 4]
        edges[new] = robust_prune(points, new, np.concatenate([near, new[peers].astype(np.int32)], axis=1), degree, relax)
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, begin, size = np.unique(target, return_index=True, return_counts=True)
        room = degree - (edges[nodes] >= 0).sum(axis=1)
        slot = np.arange(len(target)) - np.repeat(begin, size)
        back = np.full((len(nodes), int(size.max())), -1, dtype=np.int32)
        back[np.repeat(np.arange(len(nodes)), size), slot] = source
        both = np.concatenate([edges[nodes], back], axis=1)
        fits = size <= room
        packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)[:, :degree]
        edges[nodes[fits]] = packed[fits]
        full = np.flatnonzero(~fits)
        full = full[np.argsort(size[full], kind="stable")]  # nodes with as many new edges are as wide
        for some in np.array_split(full, 1 + len(full) // 256):
            if len(some):
                wide = degree + int(size[some].max())
                edges[nodes[some]] = robust_prune(points, nodes[some], both[some, :wide], degree, relax)
        done = int(new[-1]) + 1
    return edges
