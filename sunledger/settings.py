"""Tuning settings read from the Spark session. Only `RECORD_BYTES` can affect results."""

from pyspark.sql import SparkSession

SLICE_ROWS = "spark.sunledger.sliceRows"
BLOCK_HOURS = "spark.sunledger.blockHours"
BATCH_BYTES = "spark.sunledger.batchBytes"
PART_BYTES = "spark.sunledger.partBytes"
RECORD_BYTES = "spark.sunledger.recordBytes"
BROADCAST_KEYS = "spark.sunledger.broadcastKeys"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the approximate row count above which a group is split into slices across tasks."""
    return int(spark.conf.get(SLICE_ROWS, "100000"))


def block_hours(spark: SparkSession) -> int:
    """Return the length in hours of the calendar blocks used to process an hourly series."""
    return int(spark.conf.get(BLOCK_HOURS, "2048"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return how many bytes of landed files a stream reads per micro-batch."""
    return int(spark.conf.get(BATCH_BYTES, str(8 << 30)))


def get_part_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes of a file part, which is parsed as a single value."""
    return int(spark.conf.get(PART_BYTES, str(4 << 20)))


def get_max_record_bytes(spark: SparkSession) -> int:
    """Return the size above which a record is treated as corrupt, e.g. from an unclosed quote."""
    return int(spark.conf.get(RECORD_BYTES, str(64 << 20)))


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of 64-bit keys to broadcast before switching to a Bloom filter."""
    return int(spark.conf.get(BROADCAST_KEYS, "2000000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return `spark.sql.autoBroadcastJoinThreshold`, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
