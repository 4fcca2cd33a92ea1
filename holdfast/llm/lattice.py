"""Subword segmentation lattices and the forward-backward algorithm that sums over their paths."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np

from holdfast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges


def load_vocabulary(path: str) -> tuple[bytes, ...]:
    """Load the pieces of a byte-level vocabulary from a tiktoken rank file."""
    return tuple(
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    )


class PieceTrie:
    """A byte trie for vectorised matching of vocabulary pieces at many start positions."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("The vocabulary must hold every single byte")
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        # A transition is a (node, byte) pair. Its rank in the transition bitmap indexes its child.
        transitions, self._children = np.array(sorted(children.items())).T.copy()
        self._bitmap = np.zeros(4 * (len(children) + 1), np.uint64)
        np.bitwise_or.at(
            self._bitmap,
            transitions >> 6,
            np.uint64(1) << (transitions & 63).astype(np.uint64),
        )
        self._last_rank_before = lengths_to_offsets(np.bitwise_count(self._bitmap)) - 1
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, words: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and piece ids of the matches of each length, starting at 1."""
        starts = np.arange(len(words.values))
        word_ends = np.repeat(words.offsets[1:], words.lengths)
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            transitions = nodes << 8 | words.values[starts + length]
            prefix_bits = self._bitmap[transitions >> 6] << (~transitions & 63).view(
                np.uint64
            )
            has_child = prefix_bits.view(np.int64) < 0
            nodes = self._children[
                self._last_rank_before[transitions >> 6] + np.bitwise_count(prefix_bits)
            ]
            piece_ids = np.where(has_child, self._piece_at[nodes], -1)
            yield starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            length += 1
            can_extend = has_child & (starts + length < word_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """A segmentation lattice for non-empty words, with a node before each byte and after each word.

    The forward and backward passes advance one byte at a time, vectorised over words and languages.
    """

    def __init__(self, trie: PieceTrie, words: Ragged) -> None:
        word_indices = np.arange(len(words.lengths))
        self._last_nodes = words.offsets[1:] + word_indices
        self._first_nodes = words.offsets[:-1] + word_indices

        starts, piece_ids = zip(*trie.matches(words))
        piece_lengths = np.repeat(
            np.arange(1, len(starts) + 1), [len(offsets) for offsets in starts]
        )
        starts = np.concatenate(starts)
        # Edges with the same length and start offset within their words never share a node.
        layer_ids = (
            concat_ranges(0, words.lengths)[starts] * len(piece_ids) + piece_lengths
        )
        order = np.argsort(
            layer_ids.astype(np.min_scalar_type(layer_ids.max())), kind="stable"
        )
        layer_offsets = np.unique(lengths_to_offsets(np.bincount(layer_ids)))
        self._layers = list(map(slice, layer_offsets, layer_offsets[1:]))
        self._pieces = np.concatenate(piece_ids)[order]
        self._words = np.repeat(word_indices, words.lengths)[starts[order]]
        self._tails = starts[order] + self._words
        self._heads = self._tails + piece_lengths[order]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (word, language) log-likelihoods from (piece, language) log-probabilities."""
        return self._forward(log_probabilities.take(self._pieces, axis=0))[
            self._last_nodes
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece in one language, weighted by word frequency."""
        edge_log_probs = log_probabilities[self._pieces]
        log_alpha = self._forward(edge_log_probs)
        log_beta = self._sweep(
            edge_log_probs,
            self._last_nodes,
            self._heads,
            self._tails,
            self._layers[::-1],
        )
        log_joint = log_alpha[self._tails] + edge_log_probs + log_beta[self._heads]
        posteriors = np.exp(log_joint - log_alpha[self._last_nodes][self._words])
        return np.bincount(
            self._pieces, posteriors * weights[self._words], len(log_probabilities)
        )

    def _forward(self, edge_log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            edge_log_probs, self._first_nodes, self._tails, self._heads, self._layers
        )

    def _sweep(
        self,
        edge_log_probs: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: Sequence[slice],
    ) -> np.ndarray:
        """Return the log of the total probability of all paths from a start node to each node."""
        node_log_probs = np.full(
            (self._last_nodes[-1] + 1, *edge_log_probs.shape[1:]),
            -np.inf,
            edge_log_probs.dtype,
        )
        node_log_probs[start_nodes] = 0
        for layer in layers:
            path_log_probs = (
                node_log_probs.take(sources[layer], axis=0) + edge_log_probs[layer]
            )
            node_log_probs[targets[layer]] = np.logaddexp(
                node_log_probs.take(targets[layer], axis=0), path_log_probs
            )
        return node_log_probs
