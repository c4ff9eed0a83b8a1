"""Segmentation lattices with forward Viterbi scoring and backward A* search."""

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilth.llm.piece_vocabulary import DEAD_END, ROOT, Vocabulary

UNREACHABLE_COST = np.iinfo(np.int64).max // 2

# Terminate each string with a byte that is invalid in UTF-8, so no piece spans two strings.
_END_BYTE = b"\xff"


def _build_edges(data: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return each edge's start, end and piece id. Characters without a piece use byte fallback."""
    edges, is_covered = [], data == _END_BYTE[0]
    is_lead_byte = (data & 0xC0) != 0x80
    char_indices = np.cumsum(is_lead_byte, dtype=np.int32)
    char_starts = starts = np.flatnonzero(is_lead_byte)
    nodes, length = np.full(len(starts), ROOT), 0
    while len(starts):
        nodes = vocabulary.steps.ravel()[nodes * 256 + data[starts + length]].astype(
            np.int64
        )
        length += 1
        pieces = vocabulary.piece_at[nodes]
        hits = np.flatnonzero(pieces >= 0)
        match_starts = starts[hits]
        edges.append((match_starts, match_starts + length, pieces[hits]))
        if length <= 4:
            is_covered[
                match_starts[
                    char_indices[match_starts + length - 1]
                    == char_indices[match_starts]
                ]
            ] = True
        active = np.flatnonzero((nodes != DEAD_END) & (nodes < len(vocabulary.steps)))
        starts, nodes = starts[active], nodes[active]
    fallback_starts = np.flatnonzero(~is_covered[char_starts][char_indices - 1])
    edges.append(
        (
            fallback_starts,
            fallback_starts + 1,
            vocabulary.byte_pieces[data[fallback_starts]].astype(np.int32),
        )
    )
    return [np.concatenate(column) for column in zip(*edges)]


class Lattice:
    """Segmentation lattices for a batch of UTF-8 strings. Each node is a byte offset.

    ``forward[node]`` is the minimum cost from the start of the node's string. An edge's ``detour``
    is the extra cost, above that minimum, of reaching its end node through that edge.
    """

    def __init__(self, strings: pa.BinaryArray, vocabulary: Vocabulary):
        lengths = pc.binary_length(strings).to_numpy().astype(np.int64)
        self.last = np.cumsum(lengths + 1) - 1
        self.first = self.last - lengths
        terminated = pc.binary_join_element_wise(strings, _END_BYTE, b"")
        data = np.frombuffer(terminated.buffers()[2], np.uint8, self.last[-1] + 1)
        start, end, piece = _build_edges(data, vocabulary)

        # Vectorise the forward pass across strings by grouping edges by end node depth.
        node_depths = np.arange(len(data)) - np.repeat(self.first, lengths + 1)
        edge_depths = node_depths.astype(np.min_scalar_type(lengths.max()))[end]
        order = np.argsort(edge_depths, kind="stable")
        self.start = start[order]
        self.end = end[order]
        self.piece = piece[order]
        path_costs = vocabulary.costs[self.piece]
        self.forward = np.full(len(data), UNREACHABLE_COST)
        self.forward[self.first] = 0
        bounds = np.cumsum(np.bincount(edge_depths)).tolist()
        for level in map(slice, bounds, bounds[1:]):
            path_costs[level] += self.forward[self.start[level]]
            np.minimum.at(self.forward, self.end[level], path_costs[level])
        self.detour = path_costs - self.forward[self.end]

    @cached_property
    def _best_edge(self) -> np.ndarray:
        """The best incoming edge (Viterbi backpointer) per node. Ties go to the longest edge."""
        backpointers = np.full(len(self.forward), -1)
        optimal_edges = np.flatnonzero(self.detour == 0)
        np.maximum.at(backpointers, self.end[optimal_edges], optimal_edges)
        return backpointers

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each string's best piece ids, their cost and the margin to the second-best path."""
        extra_costs = self.detour.copy()
        extra_costs[self._best_edge[self._best_edge >= 0]] = UNREACHABLE_COST
        node_margins = np.full(len(self.forward), UNREACHABLE_COST)
        np.minimum.at(node_margins, self.end, extra_costs)

        on_path = np.zeros(len(self.forward), bool)
        nodes = self.last
        while len(nodes := nodes[self._best_edge[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self.start[self._best_edge[nodes]]
        margins = np.minimum.reduceat(
            np.where(on_path, node_margins, UNREACHABLE_COST), self.first
        )
        offsets = np.append(0, np.cumsum(on_path)[self.last]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(offsets, self.piece[self._best_edge[on_path]])
        return pieces, self.forward[self.last], margins

    @cached_property
    def _incoming(self) -> tuple[list[int], list[tuple]]:
        """Per-node offsets, and the (start, piece, detour) edges they index, sorted by end node."""
        order = np.argsort(self.end, kind="stable")
        offsets = np.searchsorted(self.end[order], np.arange(len(self.forward) + 1))
        columns = (
            column[order].tolist() for column in (self.start, self.piece, self.detour)
        )
        return offsets.tolist(), list(zip(*columns))

    def ranked_paths(
        self, string_index: int
    ) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield a string's paths, best first, as (cost above the best, [(position, piece), ...]).

        A* searches backward from the end, ranking a partial path by its cost so far plus its node's
        forward score. The heuristic is exact, so complete paths are yielded in order, and the total
        exceeds the best cost by the sum of the path's detours. Ties go to the path nearer completion.
        """
        offsets, edges = self._incoming
        start_node = int(self.first[string_index])
        push_count = 0
        frontier = [(0, int(self.last[string_index]), push_count, None)]
        while frontier:
            extra_cost, node, _, partial_path = heapq.heappop(frontier)
            if node == start_node:
                path = []
                while partial_path:
                    position, piece, partial_path = partial_path
                    path.append((position, piece))
                yield extra_cost, path
            for start, piece, detour in edges[offsets[node] : offsets[node + 1]]:
                push_count += 1
                extended_path = (start - start_node, piece, partial_path)
                heapq.heappush(
                    frontier, (extra_cost + detour, start, push_count, extended_path)
                )
