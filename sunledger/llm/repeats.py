"""Exact substring deduplication: remove all long substrings that repeat (Lee et al., 2022).

The corpus suffix array is built with prefix-free parsing and partitioned by trigger, since
suffixes that share their first `min_length` bytes have the same first trigger.

1. Parse all documents and count triggers by fingerprint. A suffix whose first trigger occurs
   only once is unique, so it is never sorted.
2. Build the dictionary of distinct contexts and their counts. A trigger's context is the phrase
   it closes, plus as much of the following phrases as a comparison can read. Contexts are
   identified by 128-bit digests, so only digests are shuffled. If an entry occurs more than
   once, all its suffixes tie in the corpus sort order and are therefore repeats.
3. For each trigger with an entry that occurs only once, send each of its entries to exactly one
   task. The task combines the suffix arrays of their phrases and their parse, and marks the
   suffixes that share `min_length` bytes with an adjacent suffix.
4. Hash-partition triggers with too many entries for one task into slices. Each slice emits a
   digest per distinct substring, and substrings emitted by multiple slices are also marked.

The amount of text sorted therefore scales with distinct content, not with the number of copies.

Triggers that are valid for one length are valid for any greater length, so the same parse and
sort order also detect shorter repeats, which can be reported without being removed.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from sunledger.llm import batches as arrays
from sunledger.llm.corpus import row_key, select_texts
from sunledger.llm.prefix_free import PrefixFreeParse, TriggerRule
from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import Materializer, scoped_materializer, materialize

# About 16 MB of contexts at the default length, which a task can sort in under 100 MB of memory.
CONTEXTS_PER_SLICE = 32_768
# Approximate lower bound on the size of fifty words of prose.
PASSAGE_BYTES = 250

_PARSE_SCHEMA = (
    "row_key binary, trigger long, name binary, start int, end int, length int"
)
_CONTEXTS_SCHEMA = (
    "row_key binary, trigger long, n_slices long, start long, context binary"
)
_MARKS_SCHEMA = (
    "row_key binary, start long, end long, length int, repeated boolean, digest binary"
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"n_bytes long, spans {_SPANS_SCHEMA}, kept binary, text string, passages {_SPANS_SCHEMA}"
_GROUP_KEYS = ["trigger", "slice"]


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    keep: Sequence[str] = (),
    slice_contexts: int = CONTEXTS_PER_SLICE,
    passage_length: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Substrings never cross documents but may repeat or overlap
    within one, and all occurrences are removed. Returns one row per input row: `doc_id`, the
    `keep` columns, `n_bytes`, the maximal removed `spans` (end exclusive), the remaining bytes as
    `kept`, and those bytes decoded as `text`, dropping partial characters at span boundaries.
    `passages` extends `spans` with repeats as short as `passage_length` bytes, which are reported
    but not removed. Output columns overwrite `keep` columns of the same name.

    Null text is treated as empty, and texts shorter than `min_length` are unchanged. Duplicate
    rows count as repeats of each other. IDs are only passed through, so they may be null or
    duplicated. Long texts are processed in full. Empty input returns no rows.
    """
    lengths = sorted({min_length, min(passage_length or min_length, min_length)})
    if min(lengths) < 4:
        raise ValueError("min_length and passage_length must be at least 4")
    reserved_columns = ["doc_id", *StructType.fromDDL(_RESULT_SCHEMA).names]
    passthrough_columns = [
        name for name in keep if name.lower() not in reserved_columns
    ]
    input_df = docs.select(
        "doc_id", "text", F.struct("doc_id", *passthrough_columns).alias("carried")
    )
    # Both joins pass all these columns to Python, so Spark reuses a single shuffle for both.
    keyed = select_texts(input_df, ["carried"]).select(row_key(), "text", "carried")

    duplicate_spans_df, entries_df = _look_up(keyed, lengths, slice_contexts)
    marks_df = (
        keyed.join(entries_df, "row_key")
        .mapInArrow(_extract_contexts, _CONTEXTS_SCHEMA)
        .withColumn("slice", F.pmod(F.xxhash64("row_key", "start"), F.col("n_slices")))
        .repartition(*_GROUP_KEYS)
        .sortWithinPartitions(*_GROUP_KEYS)
        .mapInArrow(partial(_mark_repeats, lengths=lengths), _MARKS_SCHEMA)
    )
    # Each digest has at most one row per slice. Confirmed spans have no digest, so they are
    # partitioned by row key instead.
    digest_count = F.count("digest").over(
        Window.partitionBy(F.coalesce("digest", "row_key"))
    )
    spans_df = (
        marks_df.withColumn("reports", digest_count)
        .filter("(repeated OR reports > 1) AND row_key IS NOT NULL")
        .select(*duplicate_spans_df.columns)
        .union(duplicate_spans_df)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "length"))).alias(
                "spans"
            )
        )
    )
    schema = StructType([keyed.schema["carried"], *StructType.fromDDL(_RESULT_SCHEMA)])
    marked_df = keyed.join(spans_df, "row_key", "left")
    deduplicated_df = marked_df.mapInArrow(
        partial(_remove_spans, lengths=lengths), schema
    )
    return deduplicated_df.select("carried.*", *deduplicated_df.columns[1:])


def _look_up(
    keyed: DataFrame, lengths: Sequence[int], slice_contexts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate contexts and the dictionary entries that still need sorting."""
    # Only `count > 1` matters, so a run of identical contexts is counted as two.
    is_run = F.col("end") - F.col("start") > F.col("length")
    count = F.sum(1 + is_run.cast("int")).alias("count")
    first_occurrence = F.min(F.struct("row_key", "start", "length")).alias("first")
    with scoped_materializer() as materializer:
        parse_df = materializer(
            keyed["row_key", "text"].mapInArrow(
                partial(_parse_documents, lengths=lengths), _PARSE_SCHEMA
            )
        )
        trigger_counts_df = materializer(
            parse_df.groupBy("trigger").agg(count).filter("count > 1")
        )
        candidates_df = materializer(
            _semi_join_on_key(parse_df, trigger_counts_df, "trigger")
        )
        dictionary_df = materializer(
            candidates_df.groupBy("trigger", "name").agg(count, first_occurrence)
        )
        duplicates_df = _semi_join_on_key(
            candidates_df, dictionary_df.filter("count > 1"), "name"
        )
        entries_df = _find_unresolved_entries(
            dictionary_df, slice_contexts, materializer
        )
        return materialize(
            duplicates_df.select("row_key", "start", "end", "length")
        ), materialize(entries_df)


def _semi_join_on_key(parse_df: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    return salted_join(
        parse_df, counts.select(key), [key], "left_semi", ["row_key", "start"], counts
    )


def _find_unresolved_entries(
    dictionary_df: DataFrame, slice_contexts: int, materializer: Materializer
) -> DataFrame:
    """Collect the `entries` per `row_key` for triggers that have a context occurring only once."""
    trigger_stats_df = materializer(
        dictionary_df.groupBy("trigger")
        .agg(F.min("count").alias("rarest"), F.count("*").alias("count"))
        .filter("rarest = 1 AND count > 1")
    )
    slice_counts_df = trigger_stats_df.select(
        "trigger", F.ceil(F.col("count") / slice_contexts).alias("n_slices")
    )
    return (
        salted_join(
            dictionary_df.select("trigger", "first.*"),
            slice_counts_df,
            ["trigger"],
            counts=trigger_stats_df,
        )
        .groupBy("row_key")
        .agg(
            F.collect_list(F.struct("trigger", "n_slices", "start", "length")).alias(
                "entries"
            )
        )
    )


def _parse_documents(
    batches: arrays.Batches, lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and offsets of each trigger's context.

    The context covers all substrings in which that trigger is the first one.
    """
    rule = TriggerRule(min(lengths))
    for chunk in arrays.split_batches(batches, "text"):
        rows, positions, fingerprints = rule.find(chunk["text"])
        text_lengths = pc.binary_length(chunk["text"]).to_numpy()
        starts = np.where(arrays.run_start_mask(rows), 0, np.roll(positions, 1) + 1)
        ends = np.minimum(positions + max(lengths), text_lengths[rows])
        valid_indices = np.flatnonzero(ends - starts >= rule.min_length)

        first_indices, run_ends, contexts = _collapse_overlapping_contexts(
            chunk["text"].cast(pa.binary()).to_pylist(),
            rows[valid_indices],
            starts[valid_indices],
            ends[valid_indices],
        )
        output_indices = valid_indices[first_indices]
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(rows[output_indices]),
                "trigger": fingerprints[output_indices],
                "name": pa.array(list(map(xxh3_128_digest, contexts)), pa.binary()),
                "start": pa.array(starts[output_indices], pa.int32()),
                "end": pa.array(run_ends, pa.int32()),
                "length": pa.array((ends - starts)[output_indices], pa.int32()),
            }
        )


def _collapse_overlapping_contexts(
    documents: list[bytes], rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[int], list[int], list[bytes]]:
    """Merge identical overlapping contexts, which are common in periodic text, into runs.

    Returns the index of each run's first context, the run's end offset, and the context bytes.
    """
    first_indices = []
    run_ends = []
    contexts = []
    last_run_by_context = {}
    for index, (row, start, end) in enumerate(
        zip(rows.tolist(), starts.tolist(), ends.tolist())
    ):
        context = documents[row][start:end]
        run_index = last_run_by_context.get((row, context))
        if run_index is not None and run_ends[run_index] >= start:
            run_ends[run_index] = end
        else:
            last_run_by_context[row, context] = len(first_indices)
            first_indices.append(index)
            run_ends.append(end)
            contexts.append(context)
    return first_indices, run_ends, contexts


def _extract_contexts(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, "text"):
        documents = chunk["text"].cast(pa.binary()).to_pylist()
        rows = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["entries"]).to_numpy()
        )
        fingerprints, n_slices, starts, lengths = chunk["entries"].flatten().flatten()
        locations = zip(rows.tolist(), starts.to_pylist(), lengths.to_pylist())
        contexts = [
            documents[row][start : start + length] for row, start, length in locations
        ]
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(rows),
                "trigger": fingerprints,
                "n_slices": n_slices,
                "start": starts.cast(pa.int64()),
                "context": pa.array(contexts, pa.binary()),
            }
        )


def _mark_repeats(
    batches: arrays.Batches, lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_group(batches, _GROUP_KEYS):
        parse = PrefixFreeParse(batch["context"], TriggerRule(min(lengths)))
        for length in lengths:
            yield from _find_repeat_spans(batch, parse, length)


def _find_repeat_spans(
    batch: pa.RecordBatch, parse: PrefixFreeParse, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one span per context with repeats. Its substrings all overlap, so it is contiguous."""
    starts = batch["start"].to_numpy()
    is_sliced = batch["n_slices"].to_numpy() > 1
    span_starts = starts + pc.binary_length(batch["context"]).to_numpy()
    span_ends = starts.copy()
    for rows, offsets, is_run_start in parse.sorted_suffixes(length):
        is_unique = is_run_start & np.roll(is_run_start, -1)
        dup_rows = rows[~is_unique]
        dup_starts = (starts[rows] + offsets)[~is_unique]
        span_starts[dup_rows], span_ends[dup_rows] = np.minimum(
            span_starts[dup_rows], dup_starts
        ), np.maximum(span_ends[dup_rows], dup_starts + length)
        if (emit_mask := is_run_start & is_sliced[rows]).any():
            yield _emit_distinct_strings(
                batch.take(rows[emit_mask]),
                offsets[emit_mask],
                is_unique[emit_mask],
                length,
            )
    marked_rows = np.flatnonzero(span_starts < span_ends)
    yield pa.record_batch(
        {
            "row_key": batch["row_key"].take(marked_rows),
            "start": span_starts[marked_rows],
            "end": span_ends[marked_rows],
            "length": np.full(len(marked_rows), length, np.int32),
            "repeated": np.ones(len(marked_rows), bool),
            "digest": pa.nulls(len(marked_rows), pa.binary()),
        }
    )


def _emit_distinct_strings(
    contexts: pa.RecordBatch, offsets: np.ndarray, is_unique: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return digests of a slice's distinct substrings. Only those unique in it need a `row_key`."""
    data, context_offsets = arrays.flatten_bytes(contexts["context"])
    digests = [
        xxh3_128_digest(data[offset : offset + length])
        for offset in (context_offsets[:-1] + offsets).tolist()
    ]
    starts = contexts["start"].to_numpy() + offsets
    return pa.record_batch(
        {
            "row_key": pc.if_else(is_unique, contexts["row_key"], None),
            "start": starts,
            "end": starts + length,
            "length": np.full(len(contexts), length, np.int32),
            "repeated": np.zeros(len(contexts), bool),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _remove_spans(
    batches: arrays.Batches, lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, "text"):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        spans = _merge_marked_spans(chunk["spans"], offsets, max(lengths))
        rows, row_bounds = (
            spans.value_parent_indices().to_numpy(),
            spans.offsets.to_numpy(),
        )
        starts, ends = (
            field.to_numpy() + offsets[rows] for field in spans.flatten().flatten()
        )
        remaining_data = np.delete(data, arrays.concat_ranges(starts, ends - starts))
        remaining_texts = arrays.binary_array(
            remaining_data,
            offsets - arrays.lengths_to_offsets(ends - starts)[row_bounds],
        )
        decoded_texts = [
            text.decode(errors="ignore") for text in remaining_texts.to_pylist()
        ]
        yield pa.record_batch(
            {
                "carried": chunk["carried"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": remaining_texts,
                "text": pa.array(decoded_texts, pa.string()),
                "passages": _merge_marked_spans(chunk["spans"], offsets, min(lengths)),
            }
        )


def _merge_marked_spans(
    marks: pa.ListArray, offsets: np.ndarray, length: int
) -> pa.ListArray:
    """Merge each text's sorted `marks` into disjoint spans, ignoring repeats under `length` bytes."""
    rows = np.repeat(
        np.arange(len(marks)), pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    starts, ends, lengths = (field.to_numpy() for field in marks.flatten().flatten())
    rows, starts, ends = (column[lengths >= length] for column in (rows, starts, ends))
    ends = np.maximum.accumulate(ends + offsets[rows]) - offsets[rows]
    is_span_start = arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], ends[np.roll(is_span_start, -1)]], ["start", "end"]
    )
    return arrays.list_array(
        spans, rows[is_span_start].searchsorted(np.arange(len(marks) + 1))
    )
