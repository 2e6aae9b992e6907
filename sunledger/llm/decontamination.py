"""Benchmark decontamination of a training corpus, using one FM-index per shard.

1. Each scan task splits its documents into fixed-size shards and indexes their words. The index
   is a table with one row per shard. It is built without a shuffle and is independent of the
   benchmark, so a corpus can be indexed once and checked against every new test set.
2. The benchmark is partitioned into fixed-size blocks, which are broadcast one at a time.
   Each shard runs a backward search for all windows in the block and locates the matches.
3. Only the hits are shuffled, to merge each document's spans across blocks.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm import batches as arrays
from sunledger.llm.corpus import row_key, select_texts
from sunledger.llm.fm_index import END_SYMBOL, BitVector, FMIndex, WaveletTree
from sunledger.sources.workspace import Materializer, scoped_materializer, materialize

WINDOW_WORDS = 10
# Indexing a shard takes about 20x its size in task memory.
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
SAMPLE_STEP = 16

_INDEX_SCHEMA = (
    "documents array<struct<doc_id: long, row_key: binary, n_words: long>>, vocabulary binary,"
    " counts binary, levels array<binary>, sampled binary, positions binary"
)
_HITS_SCHEMA = "shard long, place long, spans array<struct<start: long, end: long>>, items array<string>"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else _SPACE
    for byte in range(256)
).lower()


def build_index(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, sample_step: int = SAMPLE_STEP
) -> DataFrame:
    """Return one row per `shard`, containing its `documents` and their FM-index.

    Materialize the result before searching it. Documents are never split, so a text longer than
    `shard_bytes` produces an oversized shard. Null and empty texts have no words. IDs are passed
    through unchanged. Empty input produces no shards.
    """
    keyed_df = select_texts(docs).select("doc_id", row_key(), "text")
    index_partition = partial(
        _build_shard_indexes, shard_bytes=shard_bytes, sample_step=sample_step
    )
    return keyed_df.mapInArrow(index_partition, _INDEX_SCHEMA).withColumn(
        "shard", F.monotonically_increasing_id()
    )


def find_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans that match `window` consecutive words of a benchmark item (`item_id`, `text`).

    Returns one row per indexed row, including duplicates: `doc_id`, `row_key`, `n_words`, `spans`
    (maximal word ranges covered by matches, end exclusive), `n_hit` (their total length) and
    `items` (matching item IDs, as sorted strings). Matches never cross document boundaries.

    An item shorter than `window` is a single window; a null text or one without words has none.
    Rows with the same ID count as one item. An item with a null ID contributes spans but is not
    listed in `items`. With an empty benchmark, every document is reported as clean.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    with scoped_materializer() as materializer:
        blocks = _blocks(benchmark, block_bytes, materializer)
        hits_df = reduce(
            DataFrame.union,
            [_search_index(index, items, window, materializer) for items in blocks],
        )
        grouped_df = hits_df.groupBy("shard", "place").agg(
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
                "items"
            ),
        )
        merged_df = materialize(grouped_df.mapInArrow(_merge_block_spans, _HITS_SCHEMA))

    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return (
        index.select("shard", F.posexplode("documents").alias("place", "document"))
        .join(merged_df, ["shard", "place"], "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("spans", "items")})
        .select("document.*", "spans", n_hit.alias("n_hit"), "items")
    )


def remove_contamination(docs: DataFrame, contamination_df: DataFrame) -> DataFrame:
    """Remove each span reported by `find_contamination` from `docs`, first word through last.

    No rows are dropped. Clean texts (including nulls) and all other columns are unchanged.
    """
    rows_df = select_texts(
        docs.select("doc_id", "text", F.struct("*").alias("row")), ["row"]
    )
    spans_df = (
        contamination_df.filter("n_hit > 0").select("row_key", "spans").distinct()
    )
    joined_df = rows_df.select(row_key(), "row").join(spans_df, "row_key", "left")
    is_hit = F.isnotnull("spans")
    cleaned_text = F.arrow_udf(_remove_spans, "string")(
        F.when(is_hit, F.col("row.text")), "spans"
    )
    updated_row = F.col("row").withField(
        "text", F.when(is_hit, cleaned_text).otherwise(F.col("row.text"))
    )
    return joined_df.select(updated_row.alias("row")).select("row.*")


def find_leaked_items(benchmark: DataFrame, contamination_df: DataFrame) -> DataFrame:
    """Aggregate the output of `find_contamination` by benchmark item.

    Returns `item_id` (as a string), `n_documents` (the number of matching rows) and `first_doc_id`
    (their minimum ID). Items with no matches get 0 and null. Item IDs are deduplicated, and items
    with a null ID are dropped.
    """
    hits_df = contamination_df.select("doc_id", F.explode("items").alias("item_id"))
    leaks_df = hits_df.groupBy("item_id").agg(
        F.count("*").alias("n_documents"), F.min("doc_id").alias("first_doc_id")
    )
    items_df = benchmark.select(F.col("item_id").cast("string")).dropna().distinct()
    return items_df.join(leaks_df, "item_id", "left").fillna(0, "n_documents")


@dataclass(frozen=True)
class _TokenizedTexts:
    """Lowercased `words`, their byte offsets (`starts`) and each text's word offsets (`bounds`)."""

    words: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> _TokenizedTexts:
        data, offsets = arrays.flatten_bytes(strings)
        normalized = data.tobytes().translate(_NORMALIZATION_TABLE)
        in_word = np.pad(np.frombuffer(normalized, np.uint8) != _SPACE, 1)
        is_continuation = in_word[1:] & in_word[:-1]
        is_continuation[offsets] = False
        starts, ends = (
            np.flatnonzero(mask & ~is_continuation)
            for mask in (in_word[1:], in_word[:-1])
        )
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        words = arrays.binary_array(
            word_bytes, arrays.lengths_to_offsets(ends - starts)
        )
        return cls(words, starts, starts.searchsorted(offsets))


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The distinct windows in a block of benchmark items, stored as slices of `words`.

    Items often share a long instruction, so each window references its items through an index
    (`owners`) into the deduplicated `item_sets`.
    """

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    item_sets: list[tuple[str, ...]]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkWindows:
        tokenized = _TokenizedTexts.of(items["text"].combine_chunks())
        words = tokenized.words.dictionary_encode()
        n_words = np.diff(tokenized.bounds)
        n_windows = np.maximum(n_words - window + 1, np.minimum(n_words, 1))
        item_indices = np.repeat(np.arange(len(items)), n_windows)
        starts = arrays.concat_ranges(tokenized.bounds[:-1], n_windows)
        lengths = np.minimum(n_words, window)[item_indices]

        symbols = words.indices.to_numpy()
        window_ids = lengths
        for step in range(window):
            symbol = symbols[starts + np.minimum(step, lengths - 1)]
            _, window_ids = np.unique(window_ids << 32 | symbol, return_inverse=True)
        order = np.argsort(window_ids, kind="stable")
        bounds = [
            *np.flatnonzero(arrays.run_start_mask(window_ids[order])).tolist(),
            len(order),
        ]
        item_ids = items["item_id"].to_numpy()[item_indices[order]].tolist()
        item_set_to_index = {}
        set_indices = [
            item_set_to_index.setdefault(
                frozenset(item_ids[start:end]), len(item_set_to_index)
            )
            for start, end in zip(bounds, bounds[1:])
        ]
        first_indices = order[bounds[:-1]]
        item_sets = [tuple(item_set - {None}) for item_set in item_set_to_index]
        return cls(
            words,
            starts[first_indices],
            lengths[first_indices],
            np.array(set_indices, np.int64),
            item_sets,
        )


def _build_shard_indexes(
    batches: arrays.Batches, shard_bytes: int, sample_step: int
) -> Iterator[pa.RecordBatch]:
    for shard in arrays.split_batches(batches, "text", shard_bytes):
        tokenized = _TokenizedTexts.of(shard["text"])
        words = tokenized.words.dictionary_encode()
        symbols = np.insert(
            words.indices.to_numpy() + 1, tokenized.bounds[1:], END_SYMBOL
        )
        index = FMIndex.of(symbols, sample_step)
        documents = shard.drop_columns("text").append_column(
            "n_words", np.diff(tokenized.bounds)
        )
        vocabulary = arrays.list_array(words.dictionary, [0, len(words.dictionary)])
        levels = [level.packed for level in index.preceding.levels]
        yield pa.record_batch(
            {
                "documents": arrays.list_array(
                    documents.to_struct_array(), [0, len(shard)]
                ),
                "vocabulary": pc.binary_join(vocabulary, b" "),
                "counts": [index.preceding.counts.astype("<i4").tobytes()],
                "levels": pa.array([levels], pa.list_(pa.binary())),
                "sampled": [index.sampled.packed],
                "positions": [index.positions.astype("<i4").tobytes()],
            }
        )


def _load_fm_index(shard: dict) -> FMIndex:
    counts, positions = (
        np.frombuffer(shard[name], "<i4") for name in ("counts", "positions")
    )
    bwt = WaveletTree(list(map(BitVector, shard["levels"])), counts)
    return FMIndex(bwt, BitVector(shard["sampled"]), positions)


def _blocks(
    benchmark: DataFrame, block_bytes: int, materializer: Materializer
) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more blocks of about `block_bytes`."""
    columns = [F.col(name).cast("string") for name in ("item_id", "text")]
    items_df = materializer(benchmark.select(*columns).dropna(subset="text").distinct())
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(n_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()


def _search_index(
    index: DataFrame, items: pa.Table, window: int, materializer: Materializer
) -> DataFrame:
    broadcast_windows = index.sparkSession.sparkContext.broadcast(
        _BenchmarkWindows.of(items, window)
    )
    shards_df = index.withColumn("documents", F.col("documents.n_words"))
    hits_df = materializer(
        shards_df.mapInArrow(
            partial(_search_shards, shared=broadcast_windows), _HITS_SCHEMA
        )
    )
    broadcast_windows.destroy()
    return hits_df


def _search_shards(
    batches: arrays.Batches, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            yield _find_shard_hits(batch.slice(row, 1).to_pylist()[0], shared.value)


def _find_shard_hits(shard: dict, windows: _BenchmarkWindows) -> pa.RecordBatch:
    """Return the spans and item IDs for each document in the shard that matches any window."""
    index = _load_fm_index(shard)
    vocabulary = pc.split_pattern(pa.array([shard["vocabulary"]]), " ").flatten()
    symbol_lookup = pc.add(
        pc.index_in(windows.words.dictionary, vocabulary), 1
    ).fill_null(-1)
    symbols = symbol_lookup.to_numpy()[windows.words.indices.to_numpy()]
    first_rows, counts = index.search(symbols, windows.starts, windows.lengths)
    positions = index.locate(arrays.concat_ranges(first_rows, counts))

    text_starts = arrays.lengths_to_offsets(np.array(shard["documents"]) + 1)
    doc_indices = text_starts.searchsorted(positions, "right") - 1
    items_by_doc = defaultdict(set)
    for packed_pair in np.unique(
        doc_indices << 32 | np.repeat(windows.owners, counts)
    ).tolist():
        doc_index, set_index = divmod(packed_pair, 1 << 32)
        items_by_doc[doc_index].update(windows.item_sets[set_index])
    starts = positions - text_starts[doc_indices]
    matched_docs = sorted(items_by_doc)
    return pa.record_batch(
        {
            "shard": np.full(len(matched_docs), shard["shard"]),
            "place": np.array(matched_docs, np.int64),
            "spans": _merge_spans(
                doc_indices, starts, starts + np.repeat(windows.lengths, counts)
            ),
            "items": pa.array(
                [list(items_by_doc[doc_index]) for doc_index in matched_docs],
                pa.list_(pa.string()),
            ),
        }
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent spans. Returns one list per distinct row, in ascending order."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    is_new_span = starts > np.append(-1, ends)[:-1]
    (rows, starts), ends = np.divmod(starts[is_new_span], 1 << 32), ends[
        np.roll(is_new_span, -1)
    ] % (1 << 32)
    bounds = np.append(np.flatnonzero(arrays.run_start_mask(rows)), len(rows))
    return arrays.list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return np.repeat(np.arange(len(spans)), counts), starts, ends


def _merge_block_spans(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column_index = batch.schema.get_field_index("spans")
        yield batch.set_column(
            column_index, "spans", _merge_spans(*_flatten_spans(batch["spans"]))
        )


def _remove_spans(strings: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_chunks = []
    batch = pa.record_batch({"text": strings.fill_null(""), "spans": spans})
    for chunk in arrays.split_batches([batch], "text"):
        tokenized, (data, offsets) = _TokenizedTexts.of(
            chunk["text"]
        ), arrays.flatten_bytes(chunk["text"])
        rows, span_starts, span_ends = _flatten_spans(chunk["spans"])
        word_ends = tokenized.starts + pc.binary_length(tokenized.words).to_numpy()
        byte_starts = tokenized.starts[tokenized.bounds[rows] + span_starts]
        removed = arrays.concat_ranges(
            byte_starts, word_ends[tokenized.bounds[rows] + span_ends - 1] - byte_starts
        )
        remaining = np.delete(data, removed)
        cleaned_chunks.append(
            arrays.binary_array(remaining, offsets - removed.searchsorted(offsets))
        )
    return (
        pa.chunked_array(cleaned_chunks, pa.binary()).combine_chunks().cast(pa.string())
    )
