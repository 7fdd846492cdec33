"""Sample distinct segmentations without replacement using A* search with Gumbel noise.

After adding Gumbel noise to the log-probability of every lattice path, the top k paths form a
sample without replacement (Kool et al., ICML 2019). The noise can be sampled top-down: the maximum
perturbed score in a set of paths is a Gumbel located at the set's log-probability, truncated at the
maximum of its parent set (Maddison et al., NIPS 2014). This heuristic is exact, so A* expands only
the sets that contain the next best path. The best continuation from an edge is distributed like a
plain random walk, so the paths of all texts in a batch can be completed together.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vouchgraph.llm.batches import (
    dictionary_encode_chunks,
    flatten_strings,
    lengths_to_offsets,
)
from vouchgraph.llm.lattice import Lattice, PieceModel


class Sample(NamedTuple):
    """A segmentation with its log-probability, perturbed score and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    perturbed: float
    log_inclusion: float


class _EdgeDeviation(NamedTuple):
    """The paths that follow ``along`` for ``step`` edges and then deviate by taking ``edge``."""

    along: np.ndarray
    step: int
    edge: int


class _DeviationRange(NamedTuple):
    """The paths whose common prefix with ``along`` has an edge count in ``[first, end)``.

    ``costs[n]`` is the negative log-probability of the first ``n`` edges of ``along``.
    """

    along: np.ndarray
    costs: np.ndarray
    first: int
    end: int


def sample_segmentations(
    model: PieceModel, texts: pa.Array, seeds: Sequence[int], k: int, alpha: float
) -> list[list[Sample]]:
    """Sample up to ``k`` distinct segmentations per text, ordered by descending perturbed score."""
    walker = _RandomWalker(model, texts, alpha)
    searches = [_Search(walker.lattice, seed) for seed in seeds]
    for _ in range(k):
        prefixes = [search.next_opening() for search in searches]
        suffixes = walker.finish(prefixes, [search.random for search in searches])
        for search, prefix, suffix in zip(searches, prefixes, suffixes):
            if prefix is not None:
                search.accept(prefix, suffix)
    return [search.samples() for search in searches]


class _Search:
    """A* state for one text: a priority queue of unsampled path sets by maximum perturbed score."""

    def __init__(self, lattice: Lattice, seed: int):
        self.random = np.random.Generator(np.random.SFC64(seed))
        self._lattice = lattice
        self._agenda: list[tuple[float, int, _EdgeDeviation | _DeviationRange]] = []
        self._order = count()
        self._found: list[tuple[np.ndarray, float, float]] = []
        self._score = self.random.gumbel()

    def next_opening(self) -> np.ndarray | None:
        """Return the next best path's prefix through its deviating edge, or None if exhausted."""
        if not self._found:
            return np.empty(0, np.int32)
        while self._agenda:
            neg_score, _, paths = heapq.heappop(self._agenda)
            if isinstance(paths, _EdgeDeviation):
                self._score = -neg_score
                return np.append(paths.along[: paths.step], np.int32(paths.edge))
            self._split(paths, -neg_score)
        return None

    def accept(self, prefix: np.ndarray, suffix: np.ndarray) -> None:
        """Record a completed path and enqueue the other paths that share its prefix."""
        path = np.concatenate([prefix, suffix])
        costs = np.zeros(len(path) + 1)
        costs[1:] -= self._lattice.log_prob.take(path).cumsum()
        self._found.append((path, -costs.item(-1), self._score))
        self._offer(_DeviationRange(path, costs, len(prefix), len(path)), self._score)

    def samples(self) -> list[Sample]:
        """Return the sampled paths, using the best unsampled score as the inclusion threshold."""
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            Sample(
                self._lattice.piece.take(path),
                log_prob,
                score,
                _gumbel_log_survival(log_prob, threshold),
            )
            for path, log_prob, score in self._found
        ]

    def _split(self, paths: _DeviationRange, score: float) -> None:
        """Sample where the set's best path deviates and split there; that path keeps ``score``."""
        lattice, (base_path, costs, first, end) = self._lattice, paths
        min_cost = costs.item(first)
        max_cost = costs.item(end)
        cost = min_cost - math.log1p(
            self.random.random() * math.expm1(min_cost - max_cost)
        )
        step = (
            int(costs.searchsorted(min(cost, math.nextafter(max_cost, 0)), "right")) - 1
        )
        self._offer(_DeviationRange(base_path, costs, first, step), score)
        self._offer(_DeviationRange(base_path, costs, step + 1, end), score)

        base_edge = base_path.item(step)
        node = lattice.source.item(base_edge)
        edges = range(lattice.first_edge.item(node), lattice.first_edge.item(node + 1))
        log_probs = {
            edge: lattice.log_prob.item(edge) for edge in edges if edge != base_edge
        }
        best_edge = max(log_probs, key=lambda edge: self.random.gumbel(log_probs[edge]))
        for edge, log_prob in log_probs.items():
            edge_score = (
                score
                if edge == best_edge
                else self._below(score, log_prob - costs.item(step))
            )
            self._push(_EdgeDeviation(base_path, step, edge), edge_score)

    def _offer(self, paths: _DeviationRange, bound: float) -> None:
        """Enqueue a path set with a score sampled below ``bound``, unless the set is empty."""
        min_cost = paths.costs.item(paths.first)
        max_cost = paths.costs.item(paths.end)
        if min_cost < max_cost:
            self._push(
                paths,
                self._below(bound, _log_complement(min_cost - max_cost) - min_cost),
            )

    def _below(self, bound: float, log_prob: float) -> float:
        """Sample a Gumbel with location ``log_prob``, truncated above at ``bound``."""
        gumbel = self.random.gumbel(log_prob)
        return min(gumbel, bound) - math.log1p(math.exp(-abs(gumbel - bound)))

    def _push(self, paths: _EdgeDeviation | _DeviationRange, score: float) -> None:
        heapq.heappush(self._agenda, (-score, next(self._order), paths))


class _RandomWalker:
    """Samples random walks for a batch of texts over a shared lattice of their distinct chunks.

    No piece spans two chunks, so all chunks are walked independently in one vectorised pass.
    """

    def __init__(self, model: PieceModel, texts: pa.Array, alpha: float):
        data, offsets = flatten_strings(texts)
        sizes = np.diff(offsets)
        data = np.insert(data, offsets[:-1][sizes > 0], ord(" "))
        self._offsets = lengths_to_offsets(sizes + (sizes > 0))
        self._cuts, chunks = dictionary_encode_chunks(
            data, self._offsets, model.may_cut(data)
        )
        self._n_chunks = np.diff(np.searchsorted(self._cuts, self._offsets))
        self.lattice = Lattice(model, chunks.dictionary, alpha)
        self._to_node = (
            self.lattice.chunk_offsets.take(chunks.indices.to_numpy()) - self._cuts[:-1]
        )

    def finish(
        self, prefixes: list[np.ndarray | None], rngs: list[np.random.Generator]
    ) -> list[np.ndarray]:
        """Sample the edges that complete each text's prefix. A None prefix yields no edges."""
        lattice = self.lattice
        offsets = self._offsets.tolist()
        uniforms = np.empty(offsets[-1])
        resume_positions = self._offsets[1:].copy()
        for text_idx, (prefix, rng) in enumerate(zip(prefixes, rngs)):
            if prefix is not None:
                resume_positions[text_idx] = (
                    offsets[text_idx] + lattice.length.take(prefix).sum()
                )
                rng.random(out=uniforms[offsets[text_idx] : offsets[text_idx + 1]])

        positions = np.maximum(
            self._cuts[:-1], np.repeat(resume_positions, self._n_chunks)
        )
        active = np.flatnonzero(positions < self._cuts[1:])
        positions = positions.take(active)
        nodes = positions + self._to_node.take(active)
        edge_at = np.full(offsets[-1], -1, np.int32)
        while len(positions):
            edges = lattice.draw_edges(nodes, uniforms.take(positions))
            edge_at[positions] = edges
            strides = lattice.onward.take(edges)
            active = np.flatnonzero(strides > 0)
            positions = (positions + strides).take(active)
            nodes = (nodes + strides).take(active)

        visited = np.flatnonzero(edge_at >= 0)
        return np.split(
            edge_at.take(visited), np.searchsorted(visited, self._offsets[1:-1])
        )


def _log_complement(log_prob: float) -> float:
    return math.log(-math.expm1(log_prob))


def _gumbel_log_survival(log_prob: float, threshold: float) -> float:
    """Return the log-probability that a Gumbel with location ``log_prob`` exceeds ``threshold``."""
    margin = log_prob - threshold
    return margin if margin < -40 else _log_complement(-math.exp(min(margin, 40)))
