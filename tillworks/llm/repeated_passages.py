"""Exact byte-level substring deduplication: remove every passage that occurs more than once in a corpus.

The suffix index reports candidate windows whose anchor shares a prefix with another anchor, and only those are
reread. The windows of one anchor form an *excerpt*. Excerpts are grouped by their *core*, a substring common to all
their windows (initially the anchor prefix), and each group is compared in one task. Sorting excerpts by the bytes
after the core and by those before it identifies equal windows through the longest common prefix (LCP) of neighbours.

To handle skew, a core shared by too many distinct excerpts (a hot key) is not compared in one task. Its excerpts are
split into ranges with fewer windows and longer cores, until the groups are small enough or the core spans a whole
window and is therefore a duplicate itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import iter_utf8_bytes
from tillworks.llm.numbering import apply_with_unique_ids
from tillworks.llm.stages import workspace
from tillworks.llm.suffix_index import (
    RANGE_SCHEMA,
    SuffixIndex,
    iter_anchors,
    head_length,
)
from tillworks.operators.lookup import lookup
from tillworks.scratch import materialize, measure
from tillworks.session import expose_package

# Maximum excerpts per core that one task compares, and the approximate number that it otherwise buffers at a time.
CROWDED_CORE = 30_000
EXCERPT_BATCH_SIZE = 10_000

# Number of ranges that a hot core's windows are split into at each iteration.
CUTS = 20

# ``lead`` is the byte offset of the core from the first window's start. A null core marks a confirmed duplicate range.
Excerpt = tuple[bytes | None, int, int, int, int | None, bytes | None]
EXCERPT_SCHEMA = f"core binary, {RANGE_SCHEMA}, lead int, excerpt binary"
EXCERPT_ARROW_TYPES = {
    "core": pa.binary(),
    "doc_id": pa.int64(),
    "first": pa.int32(),
    "last": pa.int32(),
    "lead": pa.int32(),
    "excerpt": pa.binary(),
}


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 400, batches: int = 4
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_length`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never span
    document boundaries. ``batches`` sets the number of indexing batches and does not affect the result. See
    ``remove_windows`` for the output columns.

    Texts are compared as UTF-8 bytes, with null treated as empty. Each row is a separate document, even if its
    ``doc_id`` is null or duplicated, so the text of a duplicated row is removed entirely if it is long enough.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")

    def remove_passages(keyed_docs: DataFrame) -> DataFrame:
        with workspace(keyed_docs.sparkSession) as scratch_dir:
            index = SuffixIndex(keyed_docs.sparkSession, scratch_dir, min_length)
            for batch in range(batches):
                index.add(
                    keyed_docs.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch)
                )
            return remove_windows(
                keyed_docs, find_repeated_windows(index, keyed_docs), min_length
            )

    return apply_with_unique_ids(docs, remove_passages)


def find_repeated_windows(index: SuffixIndex, docs: DataFrame) -> DataFrame:
    """Return the exact ranges (doc_id, first, last) of repeated windows. ``docs`` must be the indexed documents."""
    min_length = index.min_length
    with workspace(docs.sparkSession) as scratch_dir:
        matched = docs.select(col("doc_id").cast("long"), "text").join(
            _group_ranges_by_document(index.matches()), "doc_id"
        )
        excerpts = materialize(_extract_excerpts(matched, min_length), scratch_dir)
        max_windows, duplicate_dfs = min_length - head_length(min_length) + 1, []
        while True:
            duplicate_dfs.append(excerpts.filter("core IS NULL"))
            excerpts = excerpts.filter("core IS NOT NULL")
            hot_cores = measure(
                excerpts.groupBy("core").count().filter(col("count") > CROWDED_CORE),
                scratch_dir,
            )
            if not hot_cores.row_count:
                duplicate_dfs.append(
                    _compare_excerpts(excerpts, max_windows, min_length)
                )
                break
            with_counts = lookup(excerpts, core=hot_cores)
            duplicate_dfs.append(
                _compare_excerpts(
                    with_counts.filter("count IS NULL").drop("count"),
                    max_windows,
                    min_length,
                )
            )
            excerpts = with_counts.filter("count IS NOT NULL").drop("count")
            if max_windows == 1:
                duplicate_dfs.append(excerpts)
                break
            max_windows = ceil(max_windows / CUTS)
            excerpts = materialize(
                _split_excerpts(excerpts, max_windows, min_length), scratch_dir
            )
        return materialize(
            reduce(
                DataFrame.union,
                (df.select("doc_id", "first", "last") for df in duplicate_dfs),
            )
        )


def remove_windows(docs: DataFrame, ranges: DataFrame, min_length: int) -> DataFrame:
    """Remove ranges of windows from the texts, keeping every row and adding or replacing these columns:

    - ``removed``: the merged removed spans as (start, end) byte offsets, end exclusive;
    - ``kept``: the remaining bytes, which may contain partial UTF-8 characters;
    - ``kept_text``: the remaining text with partial characters dropped, or null if the input text was null.
    """
    expose_package(docs.sparkSession)
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    @arrow_udf(
        "removed array<struct<start: int, end: int>>, kept binary, kept_text string"
    )
    def remove_spans(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        removed_spans, kept_bytes, kept_texts = [], [], []
        for text, (first, last) in zip(
            iter_utf8_bytes(texts), _iter_ranges(range_lists)
        ):
            starts, ends = _merge_spans(first, last + min_length)
            segments = [
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            ]
            removed_spans.append(list(zip(starts, ends)))
            kept_bytes.append(b"".join(segments) if starts else None)
            kept_texts.append(
                "".join(segment.decode(errors="ignore") for segment in segments)
                if starts
                else None
            )
        columns = [
            pa.array(removed_spans, span_type),
            pa.array(kept_bytes, pa.binary()),
            pa.array(kept_texts, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["removed", "kept", "kept_text"])

    base_docs = docs.drop("removed", "kept", "kept_text")
    doc_ranges = _group_ranges_by_document(ranges)
    joined = base_docs.join(
        doc_ranges, base_docs["doc_id"] == doc_ranges["doc_id"], "left"
    )
    # Most texts are unchanged, so pass null for those to avoid serializing them to Python and back.
    affected_text = when(doc_ranges["ranges"].isNotNull(), base_docs["text"])
    return joined.select(
        base_docs["*"],
        remove_spans(affected_text, doc_ranges["ranges"]).alias("removed"),
    ).withColumns(
        {
            "removed": col("removed.removed"),
            "kept": expr("coalesce(removed.kept, binary(text), X'')"),
            "kept_text": expr("coalesce(removed.kept_text, text)"),
        }
    )


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's distinct ranges into a sorted array, whose size is bounded by the text's byte length."""
    return ranges.groupBy("doc_id").agg(
        sort_array(collect_set(struct("first", "last"))).alias("ranges")
    )


def _iter_ranges(range_lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    first, last = (field.to_numpy() for field in range_lists.flatten().flatten())
    ends = np.cumsum(range_lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return ((first[start:end], last[start:end]) for start, end in zip([0, *ends], ends))


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    if not len(starts):
        return [], []
    max_ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > max_ends[:-1]
    return (
        starts[np.append(True, gaps)].tolist(),
        max_ends[np.append(gaps, True)].tolist(),
    )


def _digest(core: bytes) -> bytes:
    return blake2b(core, digest_size=16).digest()


def _extract_excerpts(matched: DataFrame, min_length: int) -> DataFrame:
    prefix_length = head_length(min_length)

    def iter_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Excerpt]:
        for batch in batches:
            documents = zip(
                batch["doc_id"].to_pylist(),
                iter_utf8_bytes(batch["text"]),
                _iter_ranges(batch["ranges"]),
            )
            for doc_id, text, (firsts, lasts) in documents:
                boundaries = np.column_stack(_merge_spans(firsts, lasts + 1)).ravel()
                for anchor_chunk in iter_anchors(text, min_length):
                    is_matched = (
                        np.searchsorted(boundaries, anchor_chunk[1], side="right") % 2
                        == 1
                    )
                    for anchor, first, last in zip(
                        *(column[is_matched].tolist() for column in anchor_chunk)
                    ):
                        core = _digest(text[anchor : anchor + prefix_length])
                        yield core, doc_id, first, last, anchor - first, text[
                            first : last + min_length
                        ]

    return matched.mapInArrow(
        lambda batches: _compact_excerpts(iter_excerpts(batches)), EXCERPT_SCHEMA
    )


def _split_excerpts(
    excerpts: DataFrame, max_windows: int, min_length: int
) -> DataFrame:
    """Split excerpts at multiples of ``max_windows`` from the core. Each new core is the overlap of those windows."""

    def iter_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Excerpt]:
        for core, doc_id, first, last, lead, excerpt in _as_rows(batches):
            min_lead = lead - (last - first)
            for split_lead in range(
                min_lead - min_lead % max_windows, lead + 1, max_windows
            ):
                last_offset = lead - split_lead
                first_offset = lead - split_lead - max_windows + 1
                new_core = _digest(
                    core
                    + split_lead.to_bytes(4, "little")
                    + excerpt[last_offset : first_offset + min_length]
                )
                start = max(first_offset, 0)
                stop = min(last_offset, last - first)
                yield new_core, doc_id, first + start, first + stop, last_offset - start, excerpt[
                    start : stop + min_length
                ]

    return excerpts.mapInArrow(
        lambda batches: _compact_excerpts(iter_splits(batches)), EXCERPT_SCHEMA
    )


def _compact_excerpts(excerpts: Iterable[Excerpt]) -> Iterator[pa.RecordBatch]:
    """Deduplicate excerpts, merge consecutive duplicate ranges and yield the result as record batches."""
    buffer: list[Excerpt] = []
    for row in _deduplicate_excerpts(excerpts):
        core, doc_id, first, last, *_ = row
        if (
            core is None
            and buffer
            and buffer[-1][:2] == (None, doc_id)
            and buffer[-1][3] + 1 == first
        ):
            row = (None, doc_id, buffer.pop()[2], last, None, None)
        elif len(buffer) >= EXCERPT_BATCH_SIZE:
            yield _as_batch(buffer)
            buffer = []
        buffer.append(row)
    if buffer:
        yield _as_batch(buffer)


def _deduplicate_excerpts(excerpts: Iterable[Excerpt]) -> Iterator[Excerpt]:
    """Emit excerpts repeated within a task as confirmed duplicates, keeping only the first for comparison."""
    seen: dict[bytes, Excerpt | None] = {}
    for row in excerpts:
        core, doc_id, first, last, lead, excerpt = row
        key = _digest(core + lead.to_bytes(4, "little") + excerpt)
        duplicate_range = (None, doc_id, first, last, None, None)
        if key in seen:
            yield from filter(None, (seen[key], duplicate_range))
            seen[key] = None
        else:
            if len(seen) >= 10 * EXCERPT_BATCH_SIZE:
                seen.clear()
            seen[key] = duplicate_range
            yield row


def _compare_excerpts(
    excerpts: DataFrame, max_windows: int, min_length: int
) -> DataFrame:
    """Find duplicate ranges among excerpts with the same core, which at most ``max_windows`` windows contain."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, group in groupby(_as_rows(batches), itemgetter(0)):
            if len(rows := list(group)) > 1:
                buffer += rows
            if len(buffer) >= EXCERPT_BATCH_SIZE:
                yield _find_duplicate_windows(buffer, max_windows - 1, min_length)
                buffer = []
        if buffer:
            yield _find_duplicate_windows(buffer, max_windows - 1, min_length)

    return (
        excerpts.repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(compare_partition, RANGE_SCHEMA)
    )


def _find_duplicate_windows(
    rows: list[Excerpt], max_lead: int, min_length: int
) -> pa.RecordBatch:
    """Return ranges of duplicate windows among excerpts that start at most ``max_lead`` bytes before their core."""
    _, doc_ids, first, last, leads, excerpts = zip(*rows)
    aligned = b"".join(
        (bytes(max_lead - lead) + text).ljust(max_lead + min_length)
        for lead, text in zip(leads, excerpts)
    )
    byte_matrix = np.frombuffer(aligned, np.uint8).reshape(len(rows), -1)
    forward_ranks, forward_lcp = _rank_with_lcp(byte_matrix[:, max_lead:])
    backward_ranks, backward_lcp = _rank_with_lcp(byte_matrix[:, min_length - 1 :: -1])
    core_offsets, leads = np.add(first, leads), np.array(leads)
    min_leads = core_offsets - last

    # Two windows are equal if, in both sort orders, they fall in the same run of rows with a long enough LCP.
    is_duplicate = np.zeros((max_lead + 3, len(rows)), np.int8)
    for lead in range(max_lead + 1):
        active_rows = np.flatnonzero((min_leads <= lead) & (lead <= leads))
        run_ids = np.cumsum(forward_lcp < min_length - lead)[
            forward_ranks[active_rows]
        ] * (len(rows) + 1)
        run_ids += np.cumsum(backward_lcp < min_length - max_lead + lead)[
            backward_ranks[active_rows]
        ]
        run_ids, active_rows = np.divmod(
            np.sort(run_ids * len(rows) + active_rows), len(rows)
        )
        matches = np.flatnonzero(run_ids[1:] == run_ids[:-1])
        is_duplicate[max_lead - lead + 1, active_rows[matches]] = is_duplicate[
            max_lead - lead + 1, active_rows[matches + 1]
        ] = 1

    row_indices, transitions = np.nonzero(np.diff(is_duplicate, axis=0).T)
    boundaries = (core_offsets[row_indices] - max_lead + transitions).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": np.array(doc_ids)[row_indices[::2]],
            "first": boundaries[::2],
            "last": boundaries[1::2] - 1,
        }
    )


def _rank_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's lexicographic rank and, in rank order, its LCP length with the previous row."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel(), kind="stable")
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    return np.argsort(order), np.append(0, lcp)


def _as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Excerpt]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in EXCERPT_ARROW_TYPES))


def _as_batch(rows: list[Excerpt]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), pa.schema(EXCERPT_ARROW_TYPES))
