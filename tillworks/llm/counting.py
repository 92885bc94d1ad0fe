"""Sum counts by 64-bit key across many parties, and return to each party the global totals for its own keys.

This is a group-by and a join back, on packed arrays instead of one row per key. Each party range-partitions its sorted
keys and sends each range to the group that aggregates it. With many parties, those slices would shrink to single keys,
and a hot key shared by all parties would skew one group. The fan-in of each group is therefore capped: above the cap,
groups merge their requests and forward them, as in a butterfly network. Three hops support 100 million parties.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.arrays import find_run_starts
from tillworks.scratch import batch_scratch, materialize

MAX_FAN_OUT = 512

REQUEST_SCHEMA = "asker long, asked long, size long, keys binary, counts binary"
# Summed over all responses, odd_total is the total count of odd keys and odd_keys is the number with a nonzero count.
RESPONSE_SCHEMA = (
    "asker long, asked long, size long, counts binary, odd_total long, odd_keys long"
)


@dataclass(frozen=True)
class CountExchange:
    """A multi-hop count aggregation. Party and group ids have one base-``fan_out`` digit for each hop to replace."""

    fan_out: int
    hops: int

    @classmethod
    def among(cls, min_parties: int) -> CountExchange:
        """Create the exchange with the fewest hops that supports at least ``min_parties`` parties."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= min_parties)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= min_parties), hops
        )

    @property
    def parties(self) -> int:
        return self.fan_out**self.hops

    def range_of(self, keys: np.ndarray, hop: int = 0) -> np.ndarray:
        """Return each key's range partition at ``hop``. Each hop subdivides the previous hop's ranges."""
        finest_ranges = (keys >> np.uint64(1)) // np.uint64(
            -(-(1 << 63) // self.parties)
        )
        ranges = finest_ranges.view(np.int64) // self.fan_out ** (self.hops - 1 - hop)
        return ranges % self.fan_out if hop else ranges

    def questions(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build one request row per key range from a party's sorted, distinct keys and their counts."""
        ranges = self.range_of(keys, hop)
        stride = self.fan_out**hop
        starts = find_run_starts(ranges)
        key_slices = list(map(slice, starts, [*starts[1:], len(keys)]))
        return pa.table(
            {
                "asker": np.full(len(key_slices), sender_id),
                "asked": sender_id
                + (ranges[starts] - sender_id // stride % self.fan_out) * stride,
                "size": np.diff(starts, append=len(keys)),
                "keys": _pack(
                    [
                        np.diff(keys[key_slice], prepend=np.uint64(0))
                        for key_slice in key_slices
                    ]
                ),
                "counts": _pack([counts[key_slice] for key_slice in key_slices]),
            }
        )

    def answer(self, requests: DataFrame, folder: str, hop: int = 0) -> DataFrame:
        """Return one response row of global totals per request row, materialized in ``folder``."""

        def aggregate_counts(rows: pa.Table) -> pa.Table:
            merged = _MergedCounts(rows)
            odd_key_counts = merged.counts[merged.keys & np.uint64(1) == 1]
            return merged.answers(
                merged.counts, odd_key_counts.sum(), np.count_nonzero(odd_key_counts)
            )

        def forward_requests(rows: pa.Table) -> pa.Table:
            merged = _MergedCounts(rows)
            return self.questions(
                rows["asked"][0].as_py(), merged.keys, merged.counts, hop + 1
            )

        def relay_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            sums = (
                responses[name].to_numpy().sum() for name in ("odd_total", "odd_keys")
            )
            return _MergedCounts(rows).answers(unpack_response_counts(responses), *sums)

        if hop == self.hops - 1:
            return materialize(
                requests.groupBy("asked").applyInArrow(
                    aggregate_counts, RESPONSE_SCHEMA
                ),
                folder,
            )
        with batch_scratch(requests.sparkSession) as scratch:
            groups = materialize(requests, scratch).groupBy("asked")
            responses = self.answer(
                groups.applyInArrow(forward_requests, REQUEST_SCHEMA), scratch, hop + 1
            )
            return materialize(
                groups.cogroup(responses.groupBy("asker")).applyInArrow(
                    relay_responses, RESPONSE_SCHEMA
                ),
                folder,
            )


def unpack_response_counts(responses: pa.Table) -> np.ndarray:
    """Unpack all responses to one party into an array of totals in key order."""
    return np.concatenate(_unpack(responses.sort_by("asked"), "counts")).view(np.int64)


class _MergedCounts:
    """The distinct keys in a group's requests, with their summed counts."""

    def __init__(self, requests: pa.Table):
        keys = np.concatenate(
            [np.cumsum(deltas) for deltas in _unpack(requests, "keys")]
        )
        self._questions = requests
        self._order = np.argsort(keys)
        self._starts = find_run_starts(keys[self._order])
        counts = np.concatenate(_unpack(requests, "counts")).view(np.int64)
        self.keys, self.counts = keys[self._order[self._starts]], np.add.reduceat(
            counts[self._order], self._starts
        )

    def answers(self, totals: np.ndarray, odd_total: int, odd_keys: int) -> pa.Table:
        request_totals = np.empty(len(self._order), np.int64)
        sums = np.zeros((2, len(self._questions)), np.int64)
        request_totals[self._order] = np.repeat(
            totals, np.diff(self._starts, append=len(self._order))
        )
        sums[:, 0] = odd_total, odd_keys
        counts = _pack(
            np.split(request_totals, np.cumsum(self._questions["size"].to_numpy())[:-1])
        )
        header_cols = {
            name: self._questions[name] for name in ("asker", "asked", "size")
        }
        return pa.table(
            {**header_cols, "counts": counts, "odd_total": sums[0], "odd_keys": sums[1]}
        )


def _pack(arrays: list[np.ndarray]) -> pa.Array:
    """Byte-shuffle and zstd-compress 64-bit integer arrays, so the zero high bytes of small values compress away."""
    planes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
        for values in arrays
    )
    return pa.array(
        [pa.compress(plane, "zstd", asbytes=True) for plane in planes], pa.binary()
    )


def _unpack(table: pa.Table, column: str) -> list[np.ndarray]:
    return [
        np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
        for packed, size in zip(table[column].to_pylist(), table["size"].to_pylist())
    ]
