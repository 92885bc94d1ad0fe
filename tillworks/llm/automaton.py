"""An n-gram model as a weighted automaton with failure arcs, for one block of documents.

See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models". A state is a
history that was seen in training, and the root is the empty history. Each seen n-gram is an arc from its history,
weighted by its log probability. A state's failure arc leads to the history without its oldest word and carries the
back-off weight. A token with no arc from the root is out of vocabulary.

N-grams are identified by 64-bit fingerprints, which are odd for unigrams. Each document ends with an end token, which
also serves as the start context of the next document.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import extend_hashes, sorted_distinct, hash_words

END_TOKEN = np.uint64(1)

# A state depends only on the last few tokens, so traversal is vectorized across lanes of this many tokens.
TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for the n-gram model.

    Unigrams use additive smoothing, ``(c + added) / (N + added (V + 1))``, where the 1 accounts for all unknown tokens.

    Higher orders use two-stage smoothing, following Zhai and Lafferty. With ``q`` the next lower-order probability,
    a token's probability is ``(1 - reserve) (c(h w) + prior q) / (c(h) + prior) + reserve q``. The probabilities
    for each history sum to 1. They depend only on raw counts, so the many successors of a frequent word never need
    to be grouped together.
    """

    order: int = 3
    added: float = 0.1
    prior: float = 100.0
    reserve: float = 0.3

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or self.added <= 0
            or self.prior <= 0
            or not 0 <= self.reserve <= 1
        ):
            raise ValueError(
                "order, added and prior must be positive, and reserve must lie in [0, 1]"
            )


class TokenBlock:
    """The concatenated tokens of a block of documents."""

    def __init__(self, texts: Iterable[bytes]):
        documents = [np.append(hash_words(text), END_TOKEN) for text in texts]
        self.lengths = np.array([len(tokens) for tokens in documents])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = np.concatenate(documents) | END_TOKEN

    def ngrams(self, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (end-position mask, fingerprints) for each n-gram length, excluding n-grams that span documents."""
        keys = self.tokens
        valid_mask = np.ones(len(self.tokens), bool)
        ngrams_by_length = [(valid_mask, keys)]
        for length in range(2, order + 1):
            keys = compute_arc_keys(np.roll(keys, 1), self.tokens)
            valid_mask = (
                valid_mask
                if length == 2
                else np.roll(valid_mask & (self.tokens != END_TOKEN), 1)
            )
            ngrams_by_length.append((valid_mask, keys[valid_mask]))
        return ngrams_by_length

    def by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def compute_arc_keys(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return extend_hashes(histories, tokens) & ~END_TOKEN


class FingerprintIndex:
    """An index of sorted fingerprints. They are uniformly distributed, so leading bits approximate a key's position."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.iinfo(np.uint64).max)
        self._shift = np.uint64(64 - len(self.keys).bit_length())
        slot_sizes = np.bincount((self.keys >> self._shift).view(np.int64))
        self._first_of_slot = (np.cumsum(slot_sizes) - slot_sizes).astype(np.int32)

    def places(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the lower bound of each query key: the index of the first key greater than or equal to it."""
        indices = self._first_of_slot[
            (query_keys >> self._shift).view(np.int64)
        ].astype(np.intp)
        pending = np.flatnonzero(self.keys[indices] < query_keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self.keys[indices[pending]] < query_keys[pending]]
        return indices


class BackoffAutomaton:
    """The states and arcs reachable from a block of documents.

    ``counts`` are the training counts of the block's distinct n-grams, sorted by fingerprint. Seen n-grams get ids in
    that order, and each id identifies both an arc and the state for that history. The root has the last id, and the
    arc with that id handles unknown tokens.
    """

    def __init__(
        self,
        block: TokenBlock,
        counts: np.ndarray,
        num_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        ngrams = block.ngrams(smoothing.order)
        occurrences = np.concatenate([keys for _, keys in ngrams])
        seen = counts > 0
        self.order = smoothing.order
        self.root = np.count_nonzero(seen)
        self.table = FingerprintIndex(sorted_distinct(occurrences)[seen])
        counts = np.append(counts[seen], 0)

        count_weight = (1 - smoothing.reserve) / (counts + smoothing.prior)
        backoff = smoothing.reserve + smoothing.prior * count_weight
        probability = (counts + smoothing.added) / (
            num_tokens + smoothing.added * (vocab_size + 1)
        )
        self.failure = np.full(len(counts), self.root)
        self.target = np.arange(len(counts))

        self.unigrams = prev_arcs = self._numbers(block.tokens)
        for valid_mask, keys in ngrams[1:]:
            arcs = np.full(len(prev_arcs), self.root)
            arcs[valid_mask] = self._numbers(keys)
            ends = np.flatnonzero(arcs != self.root)
            arc = arcs[ends]
            history = prev_arcs[ends - 1]
            suffix = prev_arcs[ends]
            probability[arc] = (
                count_weight[history] * counts[arc]
                + backoff[history] * probability[suffix]
            )
            self.failure[arc] = suffix
            # An end token resets the history to the start-of-document state.
            doc_ends = ends[block.tokens[ends] == END_TOKEN]
            self.target[arcs[doc_ends]] = self.unigrams[doc_ends]
            prev_arcs = arcs
        self.target[prev_arcs] = self.target[self.failure[prev_arcs]]
        self.weight = np.log10(probability)
        self.failure_weight = np.log10(backoff)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Read the tokens from left to right and return the log10 probability of each."""
        num_lanes = -(-len(tokens) // TOKENS_PER_LANE)
        context_len = self.order - 1
        padded = np.full(context_len + num_lanes * TOKENS_PER_LANE, END_TOKEN)
        padded[context_len : context_len + len(tokens)] = tokens
        states = np.full(num_lanes, self.root)
        weights = np.empty((context_len + TOKENS_PER_LANE, num_lanes))
        for step in range(context_len + TOKENS_PER_LANE):
            states, weights[step] = self._read(
                states, padded[step::TOKENS_PER_LANE][:num_lanes]
            )
        return weights[context_len:].T.ravel()[: len(tokens)]

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up the id of each n-gram, returning the root id for unseen n-grams."""
        indices = self.table.places(keys)
        return np.where(self.table.keys[indices] == keys, indices, self.root)

    def _read(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, following failure arcs as needed, and return the next states and weights."""
        arcs = np.full(len(states), self.root)
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arc_ids = self._numbers(
                np.where(
                    states == self.root,
                    tokens,
                    compute_arc_keys(self.table.keys[states], tokens),
                )
            )
            arcs[lanes] = arc_ids
            needs_backoff = (arc_ids == self.root) & (states != self.root)
            lanes = lanes[needs_backoff]
            tokens = tokens[needs_backoff]
            states = states[needs_backoff]
            weights[lanes] += self.failure_weight[states]
            states = self.failure[states]
        return self.target[arcs], weights + self.weight[arcs]
