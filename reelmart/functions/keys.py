"""Deterministic keys and shard numbers, derived only from row values so they are stable across runs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    conv,
    md5,
    sha2,
    shiftrightunsigned,
    substring,
    to_json,
    xxhash64,
)

from reelmart.functions.values import as_column


def stable_key(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256, JSON-encoded so nulls, empty strings and separators cannot cause collisions."""
    return sha2(
        to_json(array(*[as_column(column).cast("string") for column in columns])), 256
    )


def hash_shard(key: Column | str, num_shards: int) -> Column:
    """Return the first eight hex digits of the key's MD5 modulo ``num_shards``; easy to reproduce outside Spark."""
    return (conv(substring(md5(key), 1, 8), 16, 10).cast("bigint") % num_shards).cast(
        "int"
    )


def uniform_draw(low: float, high: float, *seeds: Column | str) -> Column:
    """Return a pseudo-random number in ``[low, high)`` that is deterministic for the given seeds."""
    return low + (high - low) * shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)
