"""SentencePiece vocabulary matching and the lattice of all possible segmentations."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from vouchgraph.llm.batches import split_bytes, flatten_strings, lengths_to_offsets

_SPACE_MARK = "▁"

# This text fails to round-trip if the model normalises, trims or emits an unknown piece.
_PROBE_TEXT = "  ﬁ\tA  \U0010fffd\n "


class PieceModel:
    """A SentencePiece vocabulary as byte strings, with a log-probability per piece.

    The model must be lossless: no normalisation, a space prepended to each text, and byte fallback.
    Unigram scores are used as is. BPE models only rank their pieces, so probabilities are derived
    from the ranks using Zipf's law. Byte fallback pieces get the score of the rarest piece.
    """

    def __init__(self, definition: bytes):
        model = SentencePieceProcessor(model_proto=definition)
        adds_dummy_prefix = "".join(model.encode("a", out_type=str)).startswith(
            _SPACE_MARK
        )
        if (
            not adds_dummy_prefix
            or model.decode(model.encode(_PROBE_TEXT)) != _PROBE_TEXT
        ):
            raise ValueError(
                "the model must keep texts as they are and put a space before each"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        piece_bytes = [b""] * len(model)
        for id_ in normal_ids:
            piece_bytes[id_] = model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode()
        self._build_trie({piece_bytes[id_]: id_ for id_ in normal_ids})
        for byte, id_ in enumerate(self.byte_ids):
            piece_bytes[id_] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())

        scores = np.array([model.get_score(id_) for id_ in normal_ids])
        if np.array_equal(scores, scores.round()):
            ranks = np.arange(1, len(normal_ids) + 1)
            scores = -np.log(ranks * (1 / ranks).sum())
        self.scores = np.full(len(model), scores.min())
        self.scores[normal_ids] = scores

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        """Build the trie. State 0 is the dead state, 1 the root; leaves have no transition row."""
        inner_prefixes = {
            piece[:size] for piece in pieces for size in range(len(piece))
        }
        prefixes = [*sorted(inner_prefixes), *sorted(pieces.keys() - inner_prefixes)]
        states = {prefix: state for state, prefix in enumerate(prefixes, start=1)}
        self._n_inner = len(inner_prefixes)
        self._steps = np.zeros(256 * (len(inner_prefixes) + 1), np.int32)
        self._piece_at = np.array(
            [-1, *(pieces.get(prefix, -1) for prefix in prefixes)], np.int32
        )
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, 0x80:0xC0] = False
        for prefix in prefixes[1:]:
            self._steps[256 * states[prefix[:-1]] + prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self._never_joined[prefix[-2], prefix[-1]] = False

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: adjacent byte pairs no piece or character spans."""
        return self._never_joined.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )

    def matches(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return all piece matches in ``data`` as ``(length, positions, ids)``, longest first.

        A match cannot be longer than ``bytes_left`` at its position. Characters without a piece of
        their own match one byte fallback piece per byte.
        """
        matches = []
        has_char_piece = np.zeros(len(data), bool)
        char_size = (
            1 + (data >= 0xC0).astype(np.uint8) + (data >= 0xE0) + (data >= 0xF0)
        )
        positions = np.arange(len(data))
        states = np.ones(len(data), np.int32)
        while len(positions):
            length = len(matches) + 1
            states = self._steps.take(256 * states + data[length - 1 :].take(positions))
            ids = self._piece_at.take(states)
            hits = np.flatnonzero(ids >= 0)
            starts = positions.take(hits)
            matches.append((length, starts, ids.take(hits)))
            has_char_piece[starts[char_size.take(starts) == length]] = True
            active = (
                (states > 0)
                & (states <= self._n_inner)
                & (bytes_left.take(positions) > length)
            )
            active = np.flatnonzero(active)
            positions = positions.take(active)
            states = states.take(active)
        fallback_positions = np.flatnonzero(~has_char_piece)
        return [
            *reversed(matches),
            (1, fallback_positions, self.byte_ids.take(data.take(fallback_positions))),
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences delimited by ``offsets`` to bytes, skipping control pieces."""
        data, piece_offsets = flatten_strings(self._spellings.take(ids))
        prefixed_texts = split_bytes(data, piece_offsets.take(offsets))
        return pc.replace_substring_regex(prefixed_texts, "^ ", "", max_replacements=1)


@lru_cache(maxsize=1)
def shared_model(definition: bytes) -> PieceModel:
    """Return a cached model that is shared by all tasks on a worker."""
    return PieceModel(definition)


class Lattice:
    """All segmentations of a set of text chunks. Nodes are byte offsets in the concatenated chunks.

    The outgoing edges of node ``n`` are ``first_edge[n]:first_edge[n + 1]``. Each has a ``source``
    node, a ``piece`` and a ``length`` in bytes; ``onward`` is that length, or zero if the edge ends
    its chunk. ``log_prob`` is the edge's transition log-probability when segmentations are sampled
    in proportion to their probability raised to the power ``alpha``.
    """

    def __init__(self, model: PieceModel, chunks: pa.Array, alpha: float):
        data, self.chunk_offsets = flatten_strings(chunks)
        chunk_ends = np.repeat(self.chunk_offsets[1:], np.diff(self.chunk_offsets))
        bytes_left = chunk_ends - np.arange(len(data))
        matches = model.matches(data, bytes_left)

        n_edges = np.bincount(
            np.concatenate([positions for _, positions, _ in matches])
        )
        self.first_edge = lengths_to_offsets(n_edges)
        self.source = np.repeat(np.arange(len(data)), n_edges)
        self.piece, self.length = np.empty((2, len(self.source)), np.int32)
        next_slot = self.first_edge[:-1].copy()
        for length, positions, ids in matches:
            edges = next_slot.take(positions)
            self.piece[edges], self.length[edges], next_slot[positions] = (
                ids,
                length,
                edges + 1,
            )

        # All chunks share one terminal node.
        is_last = self.length == bytes_left.take(self.source)
        self._target = np.where(is_last, len(data), self.source + self.length)
        self.onward = (self.length * ~is_last).astype(np.int16)
        self.log_prob = self._normalised(
            alpha * model.scores.take(self.piece), bytes_left, n_edges
        )
        self._reach = self._cumulative_chances(n_edges)

    def _normalised(
        self, weights: np.ndarray, bytes_left: np.ndarray, n_edges: np.ndarray
    ) -> np.ndarray:
        """Normalise edge weights with the backward algorithm, batched by distance to chunk end."""
        backward = np.zeros(len(bytes_left) + 1)
        nodes = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        offsets = lengths_to_offsets(n_edges.take(nodes))
        shift = np.repeat(self.first_edge.take(nodes) - offsets[:-1], np.diff(offsets))
        edges = np.arange(len(weights)) + shift
        sorted_weights = weights.take(edges)
        targets = self._target.take(edges)
        level_offsets = np.cumsum(np.bincount(bytes_left)).tolist()
        for low, high in zip(level_offsets, level_offsets[1:]):
            span = slice(offsets[low], offsets[high])
            starts = offsets[low:high] - offsets[low]
            path_scores = sorted_weights[span] + backward.take(targets[span])
            max_scores = np.maximum.reduceat(path_scores, starts)
            scaled_probs = np.exp(
                path_scores - np.repeat(max_scores, np.diff(offsets[low : high + 1]))
            )
            backward[nodes[low:high]] = max_scores + np.log(
                np.add.reduceat(scaled_probs, starts)
            )
        return weights + backward.take(self._target) - backward.take(self.source)

    def _cumulative_chances(self, n_edges: np.ndarray) -> np.ndarray:
        cdf = np.exp(self.log_prob)
        for rank in range(1, n_edges.max(initial=0) - 1):
            edges = self.first_edge.take(np.flatnonzero(n_edges > rank + 1)) + rank
            cdf[edges] += cdf.take(edges - 1)
        cdf[self.first_edge[1:] - 1] = np.inf
        return cdf

    def draw_edges(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by inverting its CDF at a uniform in ``[0, 1)``."""
        edges = self.first_edge.take(nodes)
        pending = np.flatnonzero(uniforms >= self._reach.take(edges))
        while len(pending):
            next_edges = edges.take(pending) + 1
            edges[pending] = next_edges
            pending = pending.compress(
                uniforms.take(pending) >= self._reach.take(next_edges)
            )
        return edges
