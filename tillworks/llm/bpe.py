"""Byte-level byte-pair encoding (BPE) and decoding with a given rank file.

Text is pre-tokenized into pieces by a regex. Within a piece, the adjacent pair whose concatenated bytes have the
lowest rank is merged repeatedly, leftmost first on ties. A segment tree over the byte positions holds that pair at its
root, so a piece of n bytes takes O(n log n) steps in the worst case. Texts are independent, so no shuffle is needed.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillworks.folders import Folder
from tillworks.llm.arrays import byte_lengths, build_list_column, slices_by_size
from tillworks.llm.pieces import SPLIT_PATTERN, split_texts
from tillworks.session import expose_package

# Batch sizes within a task: text bytes to encode, tree leaves to merge and tokens to decode.
TEXT_BYTES_PER_BATCH = 8 << 20
LEAVES_PER_BATCH = 1 << 16
TOKENS_PER_BATCH = 1 << 20

# Switch from vectorized to per-tree merging once at most this many trees are unfinished.
SMALL_FOREST_THRESHOLD = 8

NO_RANK = (1 << 31) - 1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, which is also the merge rank. Unused ids map to ``None``."""

    tokens: tuple[bytes | None, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(self.tokens):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its rank per line."""
        folder, _, name = path.rpartition("/")
        lines = Folder(spark, folder or ".").read_text(name).splitlines()
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(str.split, filter(None, lines))
        }
        return cls(
            tuple(by_rank.get(rank) for rank in range(max(by_rank) + 1)), pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Pieces are deduplicated, so each is merged only once."""
        piece_to_index = defaultdict(count().__next__)
        piece_indices = array("i")
        offsets = [0]
        for text_pieces in split_texts(texts, self.pattern):
            piece_indices.extend(map(piece_to_index.__getitem__, text_pieces))
            offsets.append(len(piece_indices))
        distinct_pieces = pa.array(list(piece_to_index), pa.string()).cast(pa.binary())
        ids = _get_merger(self).encode(distinct_pieces).take(np.asarray(piece_indices))
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        token_table, chunks = _get_merger(self).tokens, []
        for row_slice in slices_by_size(lengths, TOKENS_PER_BATCH):
            ids = token_ids[row_slice].flatten().fill_null(-1).to_numpy()
            tokens = token_table.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(token_table)))
            )
            chunks.append(
                pc.binary_join(build_list_column(tokens, lengths[row_slice]), b"")
            )
        return pc.if_else(
            token_ids.is_valid(),
            pa.chunked_array(chunks, pa.binary()).combine_chunks(),
            None,
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    All rows are preserved, including duplicates. Null or empty text yields no tokens. Special tokens are not
    recognized and are encoded as ordinary text. Invalid UTF-8 bytes are encoded as the replacement character.
    """
    expose_package(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices_by_size(byte_lengths(texts), TEXT_BYTES_PER_BATCH):
                yield vocabulary.encode(texts[row_slice])

    return docs.withColumn("token_ids", encode("text"))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The result is null if the list is null or contains a null or unknown id.
    """
    expose_package(df.sparkSession)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.decode, batches)

    return df.withColumn("decoded", decode("token_ids"))


class _BpeMerger:
    """Applies BPE merges using lookup tables for the id of each byte and the rank of each mergeable token pair."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.rank_by_pair = dict(pairs)
        self.tokens = pa.array(vocabulary.tokens, pa.binary())
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pairs, self.pair_ranks = np.array(
            [*pairs, (NO_RANK << 32 | NO_RANK, NO_RANK)]
        ).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], NO_RANK)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as token ids. A piece that is already in the vocabulary maps directly to its id."""
        sizes = byte_lengths(pieces)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.byte_ids[np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])]
        exact_match_ids = pc.index_in(pieces, self.tokens).fill_null(NO_RANK).to_numpy()
        in_vocab = (exact_match_ids != NO_RANK) & (sizes > 0)
        ids[np.repeat(in_vocab, sizes)] = NO_RANK
        ids[offsets[:-1][in_vocab]] = exact_match_ids[in_vocab]

        depths = np.where(in_vocab, 0, np.frexp(sizes)[1])
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            columns = np.arange(1 << depth)
            for row_slice in slices_by_size(
                np.full(len(piece_indices), 1 << depth), LEAVES_PER_BATCH
            ):
                valid_mask = columns < sizes[piece_indices[row_slice], None]
                positions = (offsets[piece_indices[row_slice], None] + columns)[
                    valid_mask
                ]
                parts = np.full(valid_mask.shape, NO_RANK)
                parts[valid_mask] = ids[positions]
                ids[positions] = _SegmentForest(self, parts, depth).merge()[valid_mask]

        token_starts = np.flatnonzero(ids != NO_RANK)
        return build_list_column(
            ids[token_starts].astype(np.int32),
            np.diff(np.searchsorted(token_starts, offsets)),
        )


class _SegmentForest:
    """One segment tree per piece, all of equal depth, so that each merge step is vectorized across pieces.

    ``parts`` has one row per piece, holding the token that starts at each byte or ``NO_RANK``, which also terminates
    each row. A leaf encodes the pair starting at its byte as ``rank << 32 | position`` and an internal node holds the
    minimum of its children, so the root is the leftmost lowest-rank pair. Remaining tokens form a doubly linked list.
    """

    def __init__(self, merger: _BpeMerger, parts: np.ndarray, depth: int):
        self.merger = merger
        self.depth = depth
        self.width = 1 << depth
        self.parts = parts.ravel()
        self.heights = np.arange(depth + 1)[:, None]
        leaves = merger.rank_of(self.parts, np.roll(self.parts, -1)) << 32 | np.arange(
            parts.size
        )
        trees = np.empty((len(parts), 2 * self.width), np.int64)
        trees[:, self.width :] = leaves.reshape(parts.shape)
        for level_size in (self.width >> height for height in range(1, depth + 1)):
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.trees = trees.ravel()

    def merge(self) -> np.ndarray:
        """Apply merges until no mergeable pair remains, and return the updated ``parts``."""
        parts, rank_of = self.parts, self.merger.rank_of
        next_pos = np.arange(1, len(parts) + 1)
        prev_pos = np.roll(np.arange(len(parts)), 1)
        roots = np.arange(1, len(self.trees), 2 * self.width)
        while (
            len(roots := roots[self.trees[roots] < NO_RANK << 32])
            > SMALL_FOREST_THRESHOLD
        ):
            token, left = np.divmod(self.trees[roots], 1 << 32)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[left] = next_pos[right]
            prev_pos[after] = left
            parts[left], parts[right] = token, NO_RANK
            self._update(right, NO_RANK)
            self._update(left, rank_of(token, parts[after]))
            has_prev = parts[before] != NO_RANK
            self._update(
                before[has_prev], rank_of(parts[before[has_prev]], token[has_prev])
            )
        for root in roots.tolist():
            tree = self.trees[root - 1 :][: 2 * self.width]
            self._finish(*map(memoryview, (tree, parts, next_pos, prev_pos)))
        return parts.reshape(-1, self.width)

    def _finish(
        self,
        tree: memoryview,
        parts: memoryview,
        next_pos: memoryview,
        prev_pos: memoryview,
    ) -> None:
        """Finish merging one tree in pure Python, since NumPy's per-call overhead would be ten times the work."""

        def update(position: int) -> None:
            rank = self.merger.rank_by_pair.get(
                parts[position] << 32 | parts[next_pos[position]], NO_RANK
            )
            node = self.width + position % self.width
            min_value = rank << 32 | position
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        while tree[1] < NO_RANK << 32:
            token, left = divmod(tree[1], 1 << 32)
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            parts[left], parts[right] = token, NO_RANK
            update(right)
            update(left)
            if left % self.width:
                update(prev_pos[left])

    def _update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update the leaves at ``positions``, at most one per tree, and propagate the minimums up to the roots."""
        tree_offsets = positions >> self.depth << self.depth + 1
        path = (self.width | positions & self.width - 1) >> self.heights
        values = np.empty(path.shape, np.int64)
        values[0] = ranks << 32 | positions
        values[1:] = self.trees[tree_offsets + (path[:-1] ^ 1)]
        self.trees[tree_offsets + path] = np.minimum.accumulate(values)


_get_merger = lru_cache(maxsize=2)(_BpeMerger)
