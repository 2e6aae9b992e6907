"""Prune rows that cannot match a join at scan time, before any shuffle.

Spark's built-in runtime filters need a simple selective predicate on the other side, and are
not pushed below a window, such as the one that selects the latest row per hour. These filters
are applied below that window.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.sources.arrow import create_small_dataframe

MAX_PERIODS = 16
# 32 MB, which gives a false positive rate of about 0.5% with 16 million keys.
MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_EPOCH = date(1970, 1, 1)

# Inclusive start and end dates; None for a bound at or beyond the limits of `date`.
Period = tuple[date | None, date | None]


def compute_covering_periods(
    ranges: DataFrame, max_periods: int = MAX_PERIODS
) -> list[Period]:
    """Return at most `max_periods` periods that tightly cover all `start_date`-`end_date` ranges.

    Periods are split at the widest gaps. The driver collects one row per start date,
    regardless of the number of ranges.
    """
    max_end_by_start = (
        ranges.groupBy(F.unix_date("start_date"))
        .agg(F.max(F.unix_date("end_date")))
        .collect()
    )
    if not max_end_by_start:
        return []
    starts, ends = zip(*sorted(max_end_by_start))
    ends = list(accumulate(ends, max))
    gaps = [(starts[i] - ends[i - 1], i) for i in range(1, len(starts))]
    splits = sorted(
        i for days, i in sorted(gaps, reverse=True)[: max_periods - 1] if days > 1
    )
    bounds = zip([0, *splits], [*splits, len(starts)])
    return [
        (_date_from_epoch_days(starts[lo]), _date_from_epoch_days(ends[hi - 1]))
        for lo, hi in bounds
    ]


def filter_by_periods(
    df: DataFrame, timestamp_col: str, periods: Sequence[Period]
) -> DataFrame:
    """Keep rows whose `timestamp_col` is in any period, using predicates Spark can push down.

    If the table also has the timestamp's `date` column, whole partitions and pages are skipped.
    """

    def in_period(period: Period) -> Column:
        start, end = period
        predicates = [F.lit(True)]
        if start:
            predicates.append(F.col(timestamp_col) >= _midnight_literal(start))
        if end:
            predicates.append(
                F.col(timestamp_col) < _midnight_literal(end + timedelta(1))
            )
        if "date" in df.columns:
            predicates.append(F.col("date").between(start or date.min, end or date.max))
        return reduce(lambda a, b: a & b, predicates)

    return df.filter(reduce(lambda a, b: a | b, map(in_period, periods), F.lit(False)))


def bloom_filter_by_keys(
    df: DataFrame, key: Sequence[Column | str], lookup_keys: DataFrame
) -> DataFrame:
    """Keep rows whose `key` is in `lookup_keys`, plus rare false positives, without shuffling `df`.

    `lookup_keys` should be materialized and distinct, with the same types as `key`. Its hashes
    are broadcast if there are few enough; otherwise they go into a Bloom filter of bounded size.
    """
    lookup_hashes = lookup_keys.select(
        F.xxhash64(*lookup_keys.columns).alias("_wanted")
    )
    row_hash = F.xxhash64(*key)
    n_keys = lookup_keys.count()
    if n_keys <= settings.get_max_broadcast_keys(df.sparkSession):
        return df.join(
            F.broadcast(lookup_hashes), row_hash == F.col("_wanted"), "left_semi"
        )

    n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index, mask = _bloom_word_and_mask(F.col("_wanted"), n_words)
    indices, values = (
        lookup_hashes.groupBy(word_index).agg(F.bit_or(mask)).toArrow().columns
    )
    words = np.zeros(n_words, np.int64)
    words[indices.to_numpy()] = values.to_numpy()
    bloom_filter = create_small_dataframe(
        df.sparkSession, [(words,)], "words array<bigint>"
    ).scalar()
    word_index, mask = _bloom_word_and_mask(row_hash, n_words)
    return df.filter(bloom_filter[word_index].bitwiseAND(mask) == mask)


def _bloom_word_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. One word per key means one memory read per probe."""
    rehashed = F.xxhash64(key_hash)
    slices = (F.shiftright(rehashed, 6 * i) for i in range(_BITS_PER_KEY))
    bit_positions = [part.bitwiseAND(63).cast("int") for part in slices]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    ]
    return F.pmod(key_hash, F.lit(n_words)).cast("int"), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _date_from_epoch_days(days: int) -> date | None:
    in_range = (date.min - _EPOCH).days < days < (date.max - _EPOCH).days
    return _EPOCH + timedelta(days) if in_range else None


def _midnight_literal(day: date) -> Column:
    return F.lit(datetime.combine(day, time()).isoformat()).cast("timestamp_ntz")
