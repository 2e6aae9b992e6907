"""Split large files into parts: chunks of complete records that can be parsed independently.

A part has its file's metadata, its `content`, the number of preceding records (`first_pos`), and
whether it covers the entire file (`whole`). If `cut_short` is set, its first record exceeded the
size limit and the start of that record was dropped.

Blocks end at a separator, which may fall inside quotes or brackets. Prefix scans over the blocks'
scan results (`readings`), never over their text, determine each block's initial parser state, the
end of its last complete record and the number of preceding records. Only the trailing partial
record is carried over to the next block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.operators.newest import top_n_per_key
from sunledger.operators.ordered import OrderedGroups, max_aggregate, sum_aggregate
from sunledger.operators.skew import salted_join
from sunledger.sources.record_syntax import RecordSyntax
from sunledger.sources.workspace import materialize

FILE_METADATA_COLUMNS = ("file_id", "location", "saved_at", "file_name")
FILE_METADATA_SCHEMA = (
    "file_id bigint, location string, saved_at timestamp_ntz, file_name string"
)

_BLOCK_KEY = ["file_id", "place"]
_BYTE_ORDER_MARK_SIZE = 3


def files_to_parts(files_df: DataFrame) -> DataFrame:
    """Convert whole-file rows to parts. Input that already holds parts is returned unchanged."""
    if "first_pos" in files_df.columns:
        return files_df
    return files_df.withColumns(
        {
            "first_pos": F.lit(0).cast("bigint"),
            "whole": F.lit(True),
            "cut_short": F.lit(False),
        }
    )


def take_first_items(parts_df: DataFrame, column: str, count: int) -> DataFrame:
    """Return the first `count` items of array `column` across each file's parts.

    Files with no items are omitted.
    """
    first_parts_df = top_n_per_key(
        parts_df.filter(F.size(column) > 0), ["file_id"], ["first_pos"], count
    )
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("first_pos", column)),
        lambda a, b: F.signum(a.first_pos - b.first_pos).cast("int"),
    )
    items = F.slice(F.flatten(sorted_parts[column]), 1, count)
    return first_parts_df.groupBy("file_id").agg(items.alias(column))


def blocks_to_parts(blocks_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Convert materialized blocks with file metadata and scan results to parts.

    Single-block files are not shuffled.
    """
    text = _text(F.substr("content", F.lit(1), _last_block_size(F.col("size"), syntax)))
    whole_df = files_to_parts(
        blocks_df.filter("whole").select(*FILE_METADATA_COLUMNS, text.alias("content"))
    )
    split_df = blocks_df.filter("NOT whole")
    return (
        whole_df
        if split_df.isEmpty()
        else whole_df.unionByName(_align_to_record_boundaries(split_df, syntax))
    )


def _text(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


def _last_block_size(bytes_read: Column, syntax: RecordSyntax) -> Column:
    """Return the size of a file's last block.

    The trailing separator is excluded unless the file size shows that it was in the source file.
    """
    unread_bytes = F.col("file_size") - bytes_read
    ends_with_separator = unread_bytes.isin(0, _BYTE_ORDER_MARK_SIZE)
    return F.col("size") - F.when(ends_with_separator, 0).otherwise(
        len(syntax.separator)
    )


def _align_to_record_boundaries(
    blocks_df: DataFrame, syntax: RecordSyntax
) -> DataFrame:
    plan_df = materialize(
        _plan_splits(
            blocks_df.select(*_BLOCK_KEY, "file_size", "size", "readings"), syntax
        )
    )
    contents_df = blocks_df.select(*FILE_METADATA_COLUMNS, "place", "content")
    part_ends_df = plan_df.filter("is_last OR records > 0").join(
        _get_carryover_prefixes(contents_df, plan_df), ["file_id", "part"], "left"
    )
    # Replace a dropped prefix with a quote so the rest of that record stays in one field.
    prefix = F.when(F.col("cut_short"), F.lit(b'"')).otherwise(
        F.coalesce("carried", F.lit(b""))
    )
    records = _text(F.concat(prefix, F.substr("content", F.lit(1), "cut")))

    records_before = F.col("records_before")
    headers_df = contents_df.join(
        materialize(part_ends_df.filter(records_before == 0)), _BLOCK_KEY
    ).select("file_id", syntax.header(records).alias("header"))
    part_ends_df = materialize(
        salted_join(part_ends_df, headers_df, ["file_id"], spread_by=["part"])
    )
    return contents_df.join(part_ends_df, _BLOCK_KEY).select(
        *FILE_METADATA_COLUMNS,
        syntax.enclose(
            records, F.col("header"), records_before == 0, F.col("is_last")
        ).alias("content"),
        F.greatest(records_before - syntax.header_records, F.lit(0)).alias("first_pos"),
        F.lit(False).alias("whole"),
        "cut_short",
    )


def _plan_splits(blocks_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Compute the `part` each block starts in and, if that part ends there, its `cut` offset."""
    prefix_scan = OrderedGroups.measure(
        blocks_df, ["file_id"], "place"
    ).fold_earlier_rows
    file_stats_df = blocks_df.groupBy("file_id").agg(
        F.max("place").alias("last"), F.count("*").alias("count")
    )
    blocks_df = salted_join(
        blocks_df,
        file_stats_df.drop("count"),
        ["file_id"],
        "inner",
        ["place"],
        file_stats_df,
    )

    # A block either preserves the quote state, flips it, or resets it to a fixed value.
    end_if_unquoted, end_if_quoted = (
        F.col("readings")[start_state].ends_quoted for start_state in (0, 1)
    )
    flip_count = sum_aggregate((end_if_unquoted & ~end_if_quoted).cast("int"))
    blocks_df = prefix_scan(
        blocks_df, flips=flip_count, offset=sum_aggregate(F.col("size"))
    )
    parity = (end_if_unquoted.cast("int") + F.col("flips")).alias("parity")
    state_reset = F.when(end_if_unquoted == end_if_quoted, F.struct("place", parity))
    start_state = ((F.zeroifnull("settled.parity") + F.col("flips")) % 2).cast("int")
    blocks_df = prefix_scan(blocks_df, settled=max_aggregate(state_reset)).withColumn(
        "reading", F.col("readings")[start_state]
    )

    block_scan = F.col("reading")
    offset = F.col("offset")
    is_last = F.col("place") == F.col("last")
    has_record_boundary = F.col("depth") + block_scan.level == syntax.record_depth
    file_end = _last_block_size(offset + F.col("size"), syntax)
    split_offset = F.when(is_last, file_end).when(has_record_boundary, block_scan.cut)
    record_count = F.when(has_record_boundary, block_scan.records).otherwise(0)
    blocks_df = prefix_scan(blocks_df, depth=sum_aggregate(block_scan.depth_change))
    blocks_df = prefix_scan(
        blocks_df.withColumns(
            {"cut": split_offset, "records": record_count, "is_last": is_last}
        ),
        part=sum_aggregate(F.isnotnull("cut").cast("int")),
        part_start=max_aggregate(offset + F.col("cut")),
        records_before=sum_aggregate(F.col("records")),
    )
    is_oversized = offset - F.zeroifnull("part_start") > settings.get_max_record_bytes(
        blocks_df.sparkSession
    )
    output_columns = ["size", "part", "cut", "records", "records_before", "is_last"]
    return blocks_df.select(
        *_BLOCK_KEY, *output_columns, is_oversized.alias("cut_short")
    )


def _get_carryover_prefixes(contents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the prefix of each part's first record that is carried over from earlier blocks."""
    split_offset = F.col("cut")
    has_tail = F.when(split_offset.isNull(), ~F.col("cut_short")).otherwise(
        split_offset < F.col("size")
    )
    tails_df = contents_df.join(
        materialize(plan_df.filter(has_tail & ~F.col("is_last"))), _BLOCK_KEY
    ).select(
        *_BLOCK_KEY,
        (F.col("part") + split_offset.isNotNull().cast("int")).alias("part"),
        F.substr("content", F.zeroifnull(split_offset) + 1)
        .cast("string")
        .alias("tail"),
    )
    sorted_tails = F.sort_array(F.collect_list(F.struct("place", "tail")))["tail"]
    prefix = F.array_join(sorted_tails, "").cast("binary")
    return tails_df.groupBy("file_id", "part").agg(prefix.alias("carried"))
