"""Brute-force reference implementations of the operators, and synthetic text generators for testing them."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from math import log10


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


def find_near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple[int, int, int, bool]]:
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = find_connected_components(list(texts), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def remove_duplicate_spans(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicated byte spans and return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in encoded_texts
        for start in range(len(text) - min_bytes + 1)
    )
    results = []
    for text in encoded_texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


class ReferenceNgramModel:
    """Reference model that computes smoothed probabilities recursively from n-gram counts. ``None`` is the end token."""

    def __init__(self, texts, smoothing):
        self.smoothing, self.counts = smoothing, Counter()
        for text in texts:
            for history, token in self.events(text):
                self.counts.update(
                    (*history[start:], token) for start in range(len(history) + 1)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.types = len(unigram_counts)

    def events(self, text):
        tokens = [None, *tokenize(text), None]
        return [
            (tuple(tokens[max(0, i - self.smoothing.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        smoothing = self.smoothing
        count = self.counts[(*history, token)]
        if not history:
            return (count + smoothing.added) / (
                self.tokens + smoothing.added * (self.types + 1)
            )
        lower_order_prob = self.probability(history[1:], token)
        smoothed_prob = (count + smoothing.prior * lower_order_prob) / (
            self.counts[history] + smoothing.prior
        )
        return (
            1 - smoothing.reserve
        ) * smoothed_prob + smoothing.reserve * lower_order_prob

    def scores(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(self.counts[(token,)] > 0 for _, token in events),
            self.tokens,
            sum(log10(self.probability((), token)) for _, token in events),
            sum(log10(self.probability(*event)) for event in events),
        )
