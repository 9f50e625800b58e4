"""Sources of cover URLs and image bytes: recorded responses or requests to a live site."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol
from urllib.parse import urlsplit
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelmart.plans.posters import current_covers
from reelmart.sources.exports import Exports
from reelmart.storage import filesystem
from reelmart.storage.scratch import Scratch, materialize


class CoverSource(Protocol):
    """Interface for bulk cover lookups. Each request has a unique key and a ``shard`` from 0 to ``workers - 1``.

    Results have at most one row per key. A missing row, or a null value with no error, means the key was not found.
    """

    def covers(self, requests_df: DataFrame, workers: int) -> DataFrame:
        """Return ``imdb_id``, ``poster_url`` and ``error`` for requests keyed by ``imdb_id``."""

    def images(self, requests_df: DataFrame, workers: int) -> DataFrame:
        """Return ``poster_url``, ``image_bytes`` and ``error`` for requests keyed by ``poster_url``."""

    def instalments(self, requests_df: DataFrame, key: str) -> Iterator[DataFrame]:
        """Split requests into one or more batches. Saving results after each batch limits work lost on interruption."""


def _with_null_error(df: DataFrame) -> DataFrame:
    return df.withColumn("error", lit(None).cast("string"))


@dataclass(frozen=True)
class RecordedCoverSource:
    """Cover source backed by ``poster_lookups`` and ``poster_files``, with ``before`` as an optional lookup cutoff.

    No live site needs throttling, so the joins use the whole cluster regardless of ``workers``.
    """

    exports: Exports
    before: datetime | None = None

    def covers(self, requests_df: DataFrame, workers: int) -> DataFrame:
        lookups = self.exports["poster_lookups"]
        if self.before:
            lookups = lookups.where(col("asked_at") < lit(self.before))
        return _with_null_error(
            current_covers(lookups).join(requests_df, "imdb_id", "left_semi")
        )

    def images(self, requests_df: DataFrame, workers: int) -> DataFrame:
        poster_files = self.exports["poster_files"].withColumnRenamed(
            "url", "poster_url"
        )
        return _with_null_error(
            poster_files.join(requests_df, "poster_url", "left_semi")
        )

    def instalments(self, requests_df: DataFrame, key: str) -> Iterator[DataFrame]:
        yield requests_df


def http_get(url: str, timeout: float = 30.0) -> bytes:
    """Fetch the body of an HTTP(S) URL. Other schemes are rejected so a bad URL cannot read an executor's files."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    with urlopen(url, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class LiveSite:
    """Cover source that calls a live site from the executors, using one task per worker to limit the load.

    ``find_cover`` maps a short IMDb id to a URL and ``download`` maps a URL to bytes. Either may return
    ``None``; an exception is recorded as that key's ``error``.
    """

    find_cover: Callable[[str], str | None]
    download: Callable[[str], bytes | None] = http_get
    instalment_size: int = 50_000

    def covers(self, requests_df: DataFrame, workers: int) -> DataFrame:
        return materialize(
            _call_per_key(
                requests_df, workers, "imdb_id", self.find_cover, "poster_url string"
            )
        )

    def images(self, requests_df: DataFrame, workers: int) -> DataFrame:
        return _call_per_key(
            requests_df, workers, "poster_url", self.download, "image_bytes binary"
        )

    def instalments(self, requests_df: DataFrame, key: str) -> Iterator[DataFrame]:
        spark = requests_df.sparkSession
        with Scratch(spark) as scratch:
            requests_df, folder = scratch.materialize(requests_df), scratch.new_path()
            if not (
                num_batches := math.ceil(requests_df.count() / self.instalment_size)
            ):
                yield requests_df
                return
            batched = requests_df.withColumn(
                "instalment", pmod(xxhash64(key), num_batches)
            )
            batched.repartition("instalment").write.parquet(
                folder, partitionBy="instalment"
            )
            for partition in filesystem.list_matching_names(
                spark, f"{folder}/instalment=*"
            ):
                yield spark.read.schema(requests_df.schema).parquet(
                    f"{folder}/{partition}"
                )


def _call_per_key(
    requests_df: DataFrame, workers: int, key: str, fetch: Callable, result_field: str
) -> DataFrame:
    def try_fetch(value: str) -> tuple:
        try:
            return value, fetch(value), None
        except Exception as error:
            return value, None, f"{type(error).__name__}: {error}"

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Yield small batches to limit memory use, since each result may be a full image.
            for start in range(0, len(batch), 64):
                yield pd.DataFrame(
                    [try_fetch(value) for value in batch[key][start : start + 64]]
                )

    shards = requests_df.repartitionById(workers, "shard").select(key)
    return shards.mapInPandas(
        fetch_partition, f"{key} string, {result_field}, error string"
    )
