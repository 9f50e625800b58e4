"""Sessionization of each user's ratings, with at most 30 minutes between consecutive ratings in a session.

Spark's session windows need a watermark and would drop late rows, so sessions are merged in the stored table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from reelmart.functions.values import integer_divide
from reelmart.operators.combine import union_all
from reelmart.plans import votes
from reelmart.sources.exports import Exports
from reelmart.storage.keyed_table import DELETED_COLUMN, KeyedTable
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Output, Warehouse
from reelmart.streaming.runner import (
    DEFAULT_BATCHES,
    run_available_now,
    read_table_stream,
)

_GAP_SECONDS = 1_800


def _sessions_table(warehouse: Warehouse) -> KeyedTable:
    schema = "user_id bigint, started_at bigint, ended_at bigint, votes bigint, rating_sum double"
    return KeyedTable(warehouse, "RatingSessions", schema, ["user_id", "started_at"])


def _build_partial_sessions(ratings: DataFrame) -> DataFrame:
    """Pre-aggregate ratings by user and 30-minute bucket. Ratings in a bucket always belong to the same session.

    This bounds the rows sorted per user by the time range, regardless of how many votes the user submits.
    """
    return (
        ratings.groupBy(
            "user_id", integer_divide("rated_at", _GAP_SECONDS).alias("half_hour")
        )
        .agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            count("*").alias("votes"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("half_hour")
    )


def _merge_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for stored sessions whose start time moved earlier."""
    sessions = union_all(
        [
            stored_sessions.withColumn("is_new", lit(False)),
            partial_sessions.withColumn("is_new", lit(True)),
        ]
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_expiry = (
        F.max("ended_at").over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        + _GAP_SECONDS
    )
    new_session_start = when(
        previous_expiry.isNull() | (col("started_at") > previous_expiry),
        col("started_at"),
    )
    # A stored session whose start changes contributes to the merged session and emits a tombstone for its old key.
    is_superseded = ~col("is_new") & (col("started_at") > col("session_start"))
    session_keys = when(is_superseded, array("session_start", "started_at")).otherwise(
        array("session_start")
    )
    return (
        sessions.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn("started_at", explode(session_keys))
        .groupBy(
            "user_id",
            "started_at",
            (col("started_at") != col("session_start")).alias(DELETED_COLUMN),
        )
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("votes").alias("votes"),
            F.sum("rating_sum").alias("rating_sum"),
            F.max("is_new").alias("is_new"),
        )
        .filter(col("is_new") | col(DELETED_COLUMN))
    )


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain user sessions in ``RatingSessions``. A late vote is assigned by event time and may merge two sessions."""
    warehouse = Warehouse.at(spark, output)
    table = _sessions_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            partial_sessions = scratch.materialize(_build_partial_sessions(batch_df))
            table.upsert(
                batch_id,
                _merge_sessions(
                    table.read(
                        before=batch_id, matching=partial_sessions.select("user_id")
                    ),
                    partial_sessions,
                ),
            )

    ratings = votes.filter_valid_ratings(
        read_table_stream(Exports(spark, data_dir), "ratings", warehouse, batches)
    )
    run_available_now(
        warehouse, {"RatingSessions": ratings.writeStream.foreachBatch(process_batch)}
    )
    return table.read().select(
        "user_id", "started_at", "ended_at", "votes", votes.mean_rating()
    )
