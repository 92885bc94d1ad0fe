"""Incremental text index built from sparse suffix arrays with the Bentley-Saxe logarithmic method.

A *window* is a substring of ``min_length`` bytes, identified by its start offset. Each window has one *anchor* (its
minimizer): the suffix within it whose leading bytes have the smallest hash. This depends only on the window's bytes, so
equal windows have anchors with equal prefixes. Only the anchors need indexing, about two per ``min_length`` bytes.

A suffix array stores anchors in the byte order of their fixed-length prefix, the ``head`` column. It is a table
bucketed and sorted by ``head``, so two arrays can be merge-joined without a shuffle. Each new batch gets its own array,
which is joined with every level on ``head``. Levels with equal batch counts are then merged, like carries in a binary
counter: n batches occupy at most log2(n) + 1 levels, and an anchor is rewritten at most log2(n) times.

Once a prefix has been seen twice, all its occurrences have been recorded as matches and the index keeps only one.
Even a passage that appears in a third of all documents therefore causes no skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, row_number

from tillworks.folders import Folder, generate_unique_name
from tillworks.llm.arrays import find_run_starts, iter_utf8_bytes
from tillworks.llm.stages import workspace
from tillworks.scratch import materialize
from tillworks.session import overriding, get_shuffle_partitions

HEAD_BYTES = 48
HASHED_BYTES = 8

# Number of windows per anchor-selection chunk, and approximate number of anchors a task sorts at a time.
WINDOW_BATCH_SIZE = 1 << 16
ANCHOR_BATCH_SIZE = 1 << 18

RANGE_SCHEMA = "doc_id long, first int, last int"
MERGE_SCAN_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SuffixIndex:
    """Append-only suffix index stored at ``path``. Resumes an existing index and supports one writer at a time.

    ``shards`` is the bucket count for a new index and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_length: int, shards: int | None = None
    ):
        if min_length < HASHED_BYTES:
            raise ValueError(f"min_length must be at least {HASHED_BYTES}")
        self.spark, self.min_length = spark, min_length
        self._path = Folder(spark, path).uri()
        self._states = Folder(spark, f"{path}/states")
        self._state = {
            "min_length": min_length,
            "shards": shards or get_shuffle_partitions(spark),
            "levels": [],
            "matches": [],
        }
        if state_files := self._states.names():
            self._state = json.loads(self._states.read_text(state_files[-1]))
        if self._state["min_length"] != min_length:
            raise ValueError(
                f"the index in {path} is for matches of {self._state['min_length']} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """Number of batches in each level, oldest first."""
        return [batch_count for batch_count, _ in self._state["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of (doc_id, text) rows whose ids are not yet indexed. On failure, the index is unchanged."""
        levels = list(self._state["levels"])
        matches_dir = generate_unique_name()
        with workspace(self.spark) as folder, overriding(
            self.spark, MERGE_SCAN_SETTINGS
        ):
            runs = materialize(_build_sorted_runs(docs, self.min_length), folder)
            by_prefix = Window.partitionBy("head").orderBy("doc_id", "first")
            anchors = runs.filter("head IS NOT NULL").repartition(
                self._state["shards"], "head"
            )
            is_duplicate = row_number().over(by_prefix) > 1
            has_next = lead("first").over(by_prefix).isNotNull()
            name = self._write(
                anchors.withColumns(
                    {"further": is_duplicate, "matched": is_duplicate | has_next}
                )
            )

            new = self._open(name)
            batch_matches = (runs.filter("head IS NULL"), new.filter("matched"))
            match_dfs = [df.select("doc_id", "first", "last") for df in batch_matches]
            for _, level in levels:
                match_dfs.append(
                    _merge_join_suffix_arrays(
                        new, self._open(level), "inner"
                    ).selectExpr("inline(array(new, old))")
                )
            reduce(DataFrame.union, match_dfs).hint("rebalance").write.parquet(
                f"{self._path}/{matches_dir}"
            )

            batch_count = 1
            while levels and levels[-1][0] == batch_count:
                joined = _merge_join_suffix_arrays(
                    self._open(name), self._open(levels.pop()[1]), "full"
                )
                merged = joined.selectExpr("head", "coalesce(old, new) AS anchor")
                name = self._write(
                    merged.selectExpr(
                        "head", "anchor.*", "false AS further", "false AS matched"
                    )
                )
                batch_count *= 2

        state = self._state | {
            "levels": [*levels, (batch_count, name)],
            "matches": [*self._state["matches"], matches_dir],
        }
        self._states.write_new_text(
            f"{len(state['matches']):010}.json", json.dumps(state)
        )
        self._state = state

    def matches(self) -> DataFrame:
        """Return window ranges (doc_id, first, last) whose anchor prefix repeats. They cover every repeated window."""
        paths = [f"{self._path}/{name}" for name in self._state["matches"]]
        return self.spark.read.schema(RANGE_SCHEMA).parquet(*paths)

    def _write(self, anchors: DataFrame) -> str:
        name = generate_unique_name()
        writer = anchors.write.bucketBy(self._state["shards"], "head").sortBy("head")
        writer.saveAsTable(
            name, format="parquet", path=f"{self._path}/{name}", compression="zstd"
        )
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _open(self, name: str) -> DataFrame:
        """Read a suffix array through a short-lived external table.

        Spark reads bucketing metadata only from the catalog. Dropping the table afterwards leaves the files intact.
        """
        self.spark.sql(
            f"CREATE TABLE {name} (head binary, {RANGE_SCHEMA}, further boolean, matched boolean) USING parquet"
            f" CLUSTERED BY (head) SORTED BY (head) INTO {self._state['shards']} BUCKETS"
            f" LOCATION {json.dumps(f'{self._path}/{name}', ensure_ascii=False)}"
        )
        anchors = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return anchors


def head_length(min_length: int) -> int:
    return max(HASHED_BYTES, min(HEAD_BYTES, min_length // 4))


def iter_anchors(
    text: bytes, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of the text, yield the anchor offsets and the first and last window of each anchor."""
    num_windows = len(text) - min_length + 1
    num_candidates = min_length - head_length(min_length) + 1
    for start in range(0, num_windows, WINDOW_BATCH_SIZE):
        chunk_size = min(WINDOW_BATCH_SIZE, num_windows - start)
        suffixes = np.ndarray(
            chunk_size + num_candidates - 1, "<u8", text, offset=start, strides=1
        )
        minimizers = suffixes * np.uint64(0x9E3779B97F4A7C15) & np.uint64(
            0xFFFFFFFF00000000
        )
        minimizers |= np.arange(start, start + len(minimizers), dtype=np.uint64)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        first = find_run_starts(minimizers)
        yield minimizers[first].astype(np.int32), start + first, start + np.append(
            first[1:], chunk_size
        ) - 1


def _merge_join_suffix_arrays(new: DataFrame, old: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two suffix arrays on ``head``, returning each prefix with its anchor from each side."""
    new, old = (
        anchors.filter("NOT further").selectExpr(
            "head", f"struct(doc_id, first, last) AS {side}"
        )
        for side, anchors in (("new", new), ("old", old))
    )
    return new.hint("merge").join(old, "head", how)


def _build_sorted_runs(docs: DataFrame, min_length: int) -> DataFrame:
    """Build bounded-size sorted runs, deduplicated by prefix. Matches within a run are emitted with a null ``head``."""
    width = head_length(min_length)

    def sort_run(chunks: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        prefixes, doc_ids, first, last = map(np.concatenate, zip(*chunks))
        order = np.argsort(prefixes.view(f"S{width}").ravel(), kind="stable")
        starts = find_run_starts(prefixes[order].view(f"S{width}").ravel())
        counts = np.diff(starts, append=len(order))
        distinct = order[starts]
        matched = np.sort(order[np.repeat(counts > 1, counts)])
        sorted_prefixes = pa.Array.from_buffers(
            pa.binary(width), len(distinct), [None, pa.py_buffer(prefixes[distinct])]
        )

        def build_range_batch(
            prefixes: pa.Array, start_idx: np.ndarray, end_idx: np.ndarray
        ) -> pa.RecordBatch:
            bounds = {
                "first": first[start_idx].astype(np.int32),
                "last": last[end_idx].astype(np.int32),
            }
            return pa.record_batch(
                {
                    "head": prefixes.cast(pa.binary()),
                    "doc_id": doc_ids[start_idx],
                    **bounds,
                }
            )

        yield build_range_batch(sorted_prefixes, distinct, distinct)
        # Periodic text has an anchor in every period, so merge adjacent ranges.
        previous = np.roll(matched, 1)
        is_start = (doc_ids[matched] != doc_ids[previous]) | (
            first[matched] != last[previous] + 1
        )
        yield build_range_batch(
            pa.nulls(is_start.sum()), matched[is_start], matched[np.roll(is_start, -1)]
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, num_buffered = [], 0
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), iter_utf8_bytes(batch["text"])
            ):
                for anchors, first, last in iter_anchors(text, min_length):
                    prefixes = sliding_window_view(
                        np.frombuffer(text, np.uint8), width
                    )[anchors]
                    chunks.append(
                        (prefixes, np.full(len(anchors), doc_id), first, last)
                    )
                    if (
                        num_buffered := num_buffered + len(anchors)
                    ) >= ANCHOR_BATCH_SIZE:
                        yield from sort_run(chunks)
                        chunks, num_buffered = [], 0
        if chunks:
            yield from sort_run(chunks)

    valid_docs = docs.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    return valid_docs.mapInArrow(index_partition, f"head binary, {RANGE_SCHEMA}")
