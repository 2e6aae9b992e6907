"""Find record boundaries in a block of CSV or JSON taken from an arbitrary file offset.

Whether a block starts inside quotes is not known up front, so it is scanned under both
assumptions. A prefix scan over these small results later selects the correct one.
"""

import re
from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions.csv_text import split_lines, split_multiline_records


class BlockScan(NamedTuple):
    """The result of scanning a block from a given quote state. Depths are relative to its start.

    Candidate record boundaries are those at the minimum nesting depth, `level`. `records` is their
    count, excluding empty lines, and `cut` is the byte offset of the last one within the block.
    """

    ends_quoted: bool
    depth_change: int = 0
    level: int | None = None
    cut: int | None = None
    records: int = 0


BLOCK_SCAN_TYPE = "struct<ends_quoted: boolean, depth_change: long, level: long, cut: long, records: long>"


class RecordSyntax(ABC):
    """A format whose records end with `separator` at nesting depth `record_depth`."""

    separator: bytes
    record_depth = 0
    header_records = 0

    @abstractmethod
    def survey(self, block: bytes, starts_quoted: bool) -> BlockScan:
        """Scan a block for record boundaries. The block must end with the separator."""

    @abstractmethod
    def enclose(
        self, records: Column, header: Column, is_first: Column, is_last: Column
    ) -> Column:
        """Wrap complete records as a standalone file, which is valid only if the input was."""

    def header(self, content: Column) -> Column:
        """Extract the header needed to parse the later parts of a file."""
        return F.lit("")


class CsvLines(RecordSyntax):
    """CSV with a header, in which every line break ends a record."""

    separator = b"\n"
    header_records = 1
    records_of = staticmethod(split_lines)

    def survey(self, block: bytes, starts_quoted: bool) -> BlockScan:
        return self._reading(block, np.empty(0, np.int64))

    def header(self, content: Column) -> Column:
        return F.get(self.records_of(content), 0)

    def enclose(
        self, records: Column, header: Column, is_first: Column, is_last: Column
    ) -> Column:
        return F.when(is_first, records).otherwise(
            F.concat(header, F.lit("\r\n"), records)
        )

    @staticmethod
    def _reading(
        block: bytes, quote_bounds: np.ndarray, prefix_length: int = 0
    ) -> BlockScan:
        data = np.frombuffer(block, np.uint8)
        newlines = np.flatnonzero(data == ord("\n"))
        record_ends = newlines[quote_bounds.searchsorted(newlines, "right") % 2 == 0]
        if not len(record_ends):
            return BlockScan(ends_quoted=True)
        lengths = (
            np.diff(record_ends, prepend=-1) - 1 - (data[record_ends - 1] == ord("\r"))
        )
        split_offset = int(record_ends[-1]) + 1
        return BlockScan(
            split_offset < len(block),
            0,
            0,
            split_offset - prefix_length,
            int(np.count_nonzero(lengths)),
        )


class QuotedCsv(CsvLines):
    """CSV with a header, in which quoted fields may contain line breaks."""

    records_of = staticmethod(split_multiline_records)
    # Only a quote at the start of a field opens it, so the one in `5" of snow` is a literal.
    _QUOTED_CELL = re.compile(rb'"(?<![^,\n]")[^"]*(?:""[^"]*)*"?')

    def survey(self, block: bytes, starts_quoted: bool) -> BlockScan:
        block = b'"' * starts_quoted + block
        spans = [match.span() for match in self._QUOTED_CELL.finditer(block)]
        return self._reading(block, np.array(spans, np.int64).ravel(), starts_quoted)


class JsonArray(RecordSyntax):
    """A single JSON array of objects, spanning any number of lines."""

    separator = b"}"
    # Braces change the depth by two, so a depth of one means directly inside the outer array.
    record_depth = 1
    _STEPS = np.zeros(256, np.int8)
    _STEPS[list(b"[]{}")] = 1, -1, 2, -2
    _ESCAPE = re.compile(rb'\\["\\]')
    _COMMA = r"\A[ \t\r\n]*+,(?![ \t\r\n]*+\])"
    _CLOSING = r"\A[ \t\r\n]*+\]"

    def survey(self, block: bytes, starts_quoted: bool) -> BlockScan:
        data = np.frombuffer(self._ESCAPE.sub(b"..", block), np.uint8)
        quotes = np.flatnonzero(data == ord('"'))
        brackets = np.flatnonzero(self._STEPS[data])
        brackets = brackets[quotes.searchsorted(brackets) % 2 == starts_quoted]
        depth_deltas = self._STEPS[data[brackets]]
        block_scan = BlockScan(
            len(quotes) % 2 != starts_quoted, int(depth_deltas.sum())
        )
        closing_braces = brackets[depth_deltas == -2]
        depths = np.cumsum(depth_deltas)[depth_deltas == -2]
        if not len(closing_braces):
            return block_scan
        record_ends = closing_braces[depths == depths.min()]
        return block_scan._replace(
            level=int(depths.min()),
            cut=int(record_ends[-1]) + 1,
            records=len(record_ends),
        )

    def enclose(
        self, records: Column, header: Column, is_first: Column, is_last: Column
    ) -> Column:
        open_array = (
            F.when(is_first, records)
            .when(
                records.rlike(self._COMMA), F.regexp_replace(records, self._COMMA, "[")
            )
            .when(records.rlike(self._CLOSING), F.concat(F.lit("["), records))
            # Anything else is invalid after an object, so prepend one to preserve the syntax error.
            .otherwise(F.concat(F.lit("[{}"), records))
        )
        return F.concat(open_array, F.when(is_last, "").otherwise("]"))


CSV_LINES = CsvLines()
QUOTED_CSV = QuotedCsv()
JSON_ARRAY = JsonArray()
