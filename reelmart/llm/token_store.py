"""Random-access storage for a tokenised corpus, compressed with one Re-Pair grammar per shard.

The directory contains two Parquet tables. Each row of ``shards`` holds consecutive whole documents: their ``doc_ids``
and ``doc_lengths``, and the five arrays of the shard's ``Grammar`` as binary columns in NumPy's ``.npy`` format, each
in the smallest unsigned type that fits. ``offset`` is the shard's token offset within its ``part`` (the output
partition of one task), and the small ``parts`` table holds each partition's global ``start`` offset.
"""

import io
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from reelmart.arguments import require_at_least
from reelmart.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    slice_by_bytes,
    text_bytes,
)
from reelmart.llm.grammar import Grammar, re_pair
from reelmart.llm.tokens import ID_TYPE, to_id_blocks, broadcast_encoder
from reelmart.storage import filesystem

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS)
)
# Rows are large. Small row groups keep reader memory low and let a point lookup skip most of a file.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}


class TokenStore:
    """A directory-backed token store. Token ids are returned as binary columns of little-endian uint32 values."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def write(
        self,
        docs: DataFrame,
        tokenizer: str,
        end_id: int,
        shard_bytes: int = SLICE_BYTES,
    ) -> None:
        """Write the token ids of each row's full text, followed by ``end_id``, ordered by ``doc_id``.

        A null text is stored as just ``end_id``. Null document ids sort first; rows with the same id are all stored,
        ordered deterministically by text hash. Each shard holds about ``shard_bytes`` of text. The directory must not
        already contain a store. Spark commits the files, so failed task attempts leave no partial output.
        """
        require_at_least(1, shard_bytes=shard_bytes)
        encoder = broadcast_encoder(self._spark, tokenizer, end_id)

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for shard in (
                batch[rows]
                for batch in batches
                for rows in slice_by_bytes(batch["text"], shard_bytes)
            ):
                ids, counts = encoder.value.encode(shard["text"].to_pylist())
                index = {"doc_ids": shard["doc_id"], "doc_lengths": counts}
                yield pa.record_batch(
                    {
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        **{
                            name: pa.ListArray.from_arrays([0, len(shard)], values)
                            for name, values in index.items()
                        },
                        **{
                            name: [_serialize_array(array)]
                            for name, array in vars(re_pair(ids)).items()
                        },
                    }
                )
                offset += len(ids)

        sort_keys = ["doc_id", xxhash64("text")]
        texts = docs.select(
            col("doc_id").cast("bigint"), text_bytes("text").alias("text")
        )
        shards = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(compress, _SHARD_SCHEMA)
        )
        shards = shards.withColumns(
            {
                "part": spark_partition_id(),
                "first_id": array_min("doc_ids"),
                "last_id": array_max("doc_ids"),
            }
        )
        filesystem.create_writer(shards).options(**_PARQUET_OPTIONS).parquet(
            f"{self._folder}/shards"
        )

        partition_sizes = (
            self._table("shards").groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        start = F.sum("size").over(Window.orderBy("part")) - col("size")
        filesystem.create_writer(partition_sizes.withColumn("start", start)).parquet(
            f"{self._folder}/parts"
        )

    def documents(
        self, first_id: int | None = None, last_id: int | None = None
    ) -> DataFrame:
        """Return ``doc_id``, global ``start``, ``n_tokens`` and ``ids`` for all documents or an inclusive id range."""
        shards = self._shards()
        if first_id is not None:
            shards = shards.filter(col("last_id") >= first_id)
        if last_id is not None:
            shards = shards.filter(col("first_id") <= last_id)

        def is_in_range(doc_id: int | None) -> bool:
            if doc_id is None:
                return first_id is None and last_id is None
            return (first_id is None or doc_id >= first_id) and (
                last_id is None or doc_id <= last_id
            )

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                if matching_rows := [
                    row
                    for row, doc_id in enumerate(shard["doc_ids"])
                    if is_in_range(doc_id)
                ]:
                    offsets = sizes_to_offsets(shard["doc_lengths"])[
                        matching_rows[0] : matching_rows[-1] + 2
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(shard["doc_ids"], pa.int64()).take(
                                matching_rows
                            ),
                            "start": shard["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_id_blocks(
                                grammar.expand(offsets[0], offsets[-1]),
                                np.diff(offsets),
                            ),
                        }
                    )

        return shards.mapInArrow(
            decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at global offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per shard."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                local_start = max(start - shard["start"], 0)
                local_stop = min(stop - shard["start"], shard["n_tokens"])
                ids = grammar.expand(local_start, local_stop).astype(ID_TYPE)
                yield pa.record_batch(
                    {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
                )

        def overlaps(size_col: str) -> Column:
            return greatest("start", lit(start)) < least(
                col("start") + col(size_col), lit(stop)
            )

        first_part, last_part = (
            self._table("parts")
            .filter(overlaps("size"))
            .agg(F.min("part"), F.max("part"))
            .first()
        )
        shards = self._shards().filter(
            col("part").between(lit(first_part), lit(last_part)) & overlaps("n_tokens")
        )
        return shards.mapInArrow(decode, "start bigint, ids binary")

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def _shards(self) -> DataFrame:
        """Return the shards with their global ``start`` offset.

        ``parts`` is safe to broadcast: it has at most one row per shuffle partition of the write.
        """
        joined = self._table("shards").join(broadcast(self._table("parts")), "part")
        return joined.withColumn("start", col("start") + col("offset"))


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(
        buffer,
        array.astype(np.min_scalar_type(array.max(initial=0))),
        allow_pickle=False,
    )
    return buffer.getvalue()


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield shard, Grammar(
                *(
                    np.load(io.BytesIO(shard[name]), allow_pickle=False)
                    for name in _GRAMMAR_FIELDS
                )
            )
