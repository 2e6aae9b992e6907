"""Order MinHash (Marçais et al., 2019): fingerprints that follow edit distance, in plain SQL.

MinHash sees a text as a set. Here each k-mer is numbered by its occurrence, so repetition
counts, and the least few under each hash order are hashed together in the order in which the
text has them, so moving passages about counts too.

The hash orders are rotations of one ring of hashes. The least k-mers of an order are then the
first ones after its starting point, so one sort and a few binary searches serve all orders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.llm.expressions import count_below, bind_once

# A word, or one character of a run too long to be a word, as in scripts without spaces.
WORD_PATTERN = r"(?<!\S)\S{1,32}+(?!\S)|\S"
CHARACTER_PATTERN = r"(?s)."

# An item is one long: a hash in the high bits, and a position in the text in the low ones.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def fingerprint(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    n_tuples: int = 64,
    symbol: str = WORD_PATTERN,
) -> Column:
    """The signature of a whole text: `n_tuples` hexadecimal hashes, joined by hyphens.

    A k-mer is `k` consecutive matches of the pattern `symbol`. Equal texts have equal
    fingerprints. A text of fewer than `k` symbols is one k-mer; null and empty texts and those
    without any symbol share one fingerprint. A text of n symbols takes n log n time.
    """
    symbols = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbol), 0)
    ring = bind_once(
        bind_once(symbols, lambda found: _sorted_kmers(found, k)), _rehash_by_occurrence
    )
    origins = [
        -(1 << 63) + (turn << 64) // n_tuples & ~_POSITION_MASK
        for turn in range(n_tuples)
    ]

    def signature(items: Column) -> Column:
        starts = F.array(*(F.lit(origin).cast("long") for origin in origins))
        return F.transform(
            starts, lambda origin: _tuple_hash(items, origin, tuple_size)
        )

    return F.array_join(bind_once(ring, signature), "-")


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of tuples, from 0 to 1, in which two fingerprints agree; null if one is null."""
    agreements = F.zip_with(
        F.split(first, "-"), F.split(second, "-"), lambda a, b: a == b
    )
    return bind_once(
        agreements,
        lambda each: F.size(F.filter(each, lambda same: same)) / F.size(each),
    )


def _pack_item(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(item: Column) -> Column:
    return F.shiftright(item, _POSITION_BITS)


def _unpack_position(item: Column) -> Column:
    return item.bitwiseAND(_POSITION_MASK)


def _sorted_kmers(symbols: Column, k: int) -> Column:
    """An item per k-mer, sorted so that equal k-mers stand together, in text order."""

    def kmer(at: Column) -> Column:
        return _pack_item(
            F.xxhash64(*(F.get(symbols, at + step) for step in range(k))), at
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(symbols) - k, F.lit(0)))
    return F.sort_array(F.transform(starts, kmer))


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Hash each k-mer anew with its place among its equals, and sort by that hash."""

    def starts_run(at: Column) -> Column:
        return ~_unpack_hash(F.get(kmers, at)).eqNullSafe(
            _unpack_hash(F.get(kmers, at - 1))
        )

    def numbered(start: Column, end: Column) -> Column:
        return F.transform(
            F.sequence(start, end - 1),
            lambda at: _pack_item(
                F.xxhash64(_unpack_hash(kmers[at]), at - start),
                _unpack_position(kmers[at]),
            ),
        )

    def runs(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda at, run: numbered(
                at, F.coalesce(F.get(starts, run + 1), F.size(kmers))
            ),
        )

    run_starts = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), starts_run)
    return F.sort_array(F.flatten(bind_once(run_starts, runs)))


def _tuple_hash(items: Column, origin: Column, size: int) -> Column:
    """The hash of the `size` items that follow `origin` on the ring, taken in text order."""

    def by_position(at: Column) -> Column:
        item = items[at % F.size(items)]
        return F.struct(
            _unpack_position(item).alias("position"), _unpack_hash(item).alias("hash")
        )

    places = bind_once(
        count_below(items, origin), lambda first: F.sequence(first, first + size - 1)
    )
    in_text_order = F.sort_array(F.transform(places, by_position))["hash"]
    return F.lower(
        F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(in_text_order), 32)), 8, "0")
    )
