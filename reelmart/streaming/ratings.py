"""Tables maintained incrementally from the ratings stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, date_add, desc, explode, isnotnull

from reelmart.changes.votes import totals_table
from reelmart.functions.values import utc_day
from reelmart.operators.ordering import top_per_group
from reelmart.operators.skew import get_shuffle_partitions
from reelmart.plans import votes
from reelmart.plans.lists import GENRES
from reelmart.plans.movies import deduplicate_movies
from reelmart.sources.exports import Exports
from reelmart.storage.keyed_table import KeyedTable
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Output, Warehouse
from reelmart.streaming.runner import (
    DEFAULT_BATCHES,
    create_append_writer,
    run_available_now,
    read_table_stream,
)

_CHART_DAYS = 7
_CHART_TOP_N = 10


def stream_vote_totals(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update ``LiveVoteTotals`` and return each movie's title, vote count and average rating."""
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    table = totals_table(warehouse, "LiveVoteTotals")
    ratings = read_table_stream(exports, "ratings", warehouse, batches).select(
        "movie_id", "rating"
    )
    ratings = ratings.filter(isnotnull("movie_id"))
    writer = ratings.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.add(
            batch_id, votes.compute_vote_totals(batch_df)
        )
    )
    run_available_now(warehouse, {"LiveVoteTotals": writer})
    movies = deduplicate_movies(exports["movies_metadata"], "title").select(
        "movie_id", "title"
    )
    return movies.join(votes.compute_vote_summary(table.read()), "movie_id", "left")


def stream_standing_ratings(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the latest rating per user and movie into ``StandingRatings``; invalid rows go to ``InvalidArrivals``."""
    warehouse = Warehouse.at(spark, output)
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint, first_rated_at bigint"
    table = KeyedTable(
        warehouse,
        "StandingRatings",
        schema,
        ["user_id", "movie_id"],
        rules=votes.LATEST_RATING_AGGREGATIONS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, votes.standing_ratings(batch_df))

    ratings = read_table_stream(Exports(spark, data_dir), "ratings", warehouse, batches)
    invalid_ratings = votes.filter_invalid_ratings(ratings)
    writers = {
        "StandingRatings": ratings.writeStream.foreachBatch(process_batch),
        "InvalidArrivals": create_append_writer(
            warehouse, "InvalidArrivals", invalid_ratings
        ),
    }
    run_available_now(warehouse, writers)
    warehouse.attach("InvalidArrivals", invalid_ratings.schema)
    return table.read()


def stream_genre_activity(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the vote count and mean rating per genre and day in ``GenreActivity``, ignoring duplicate votes.

    Each micro-batch is deduplicated against ``CountedVotes``, reading only the month partitions of its votes. New
    votes are pre-aggregated by movie and day before joining to genres, so popular movies do not skew the join.
    """
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    schema = "genre string, vote_day date, votes bigint, rating_sum double"
    table = KeyedTable(warehouse, "GenreActivity", schema, ["vote_day", "genre"])
    dedup_keys = ["vote_day", *votes.VOTE_KEY]
    vote_schema = (
        "vote_day date, user_id bigint, movie_id bigint, rated_at bigint, rating double"
    )
    counted_votes = KeyedTable(warehouse, "CountedVotes", vote_schema, dedup_keys)
    genres = materialize(GENRES.links(exports))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_votes = batch_df.withColumn("vote_day", utc_day("rated_at")).select(
            *dedup_keys
        )
        counted_votes.upsert(
            batch_id,
            batch_votes.distinct().join(
                counted_votes.read(before=batch_id, matching=batch_votes),
                dedup_keys,
                "left_anti",
            ),
        )
        movie_totals = votes.aggregate_ratings(
            counted_votes.changes(batch_id), "movie_id", "vote_day"
        )
        sums = [F.sum(column).alias(column) for column in ("votes", "rating_sum")]
        table.add(
            batch_id,
            genres.join(movie_totals, "movie_id")
            .groupBy("genre", "vote_day")
            .agg(*sums),
        )

    ratings = votes.filter_valid_ratings(
        read_table_stream(exports, "ratings", warehouse, batches)
    ).select(*votes.VOTE_KEY)
    run_available_now(
        warehouse, {"GenreActivity": ratings.writeStream.foreachBatch(process_batch)}
    )
    return table.read().select("genre", "vote_day", "votes", votes.mean_rating())


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each day's top ten movies by vote count over a trailing seven-day window in ``TrendingCharts``.

    Each micro-batch increments the counts in ``DailyVotes`` and recomputes only the charts whose window it affects.
    """
    warehouse = Warehouse.at(spark, output)
    counts_ddl = "movie_id bigint, votes bigint"
    daily_votes = KeyedTable(
        warehouse,
        "DailyVotes",
        f"vote_day date, {counts_ddl}",
        ["vote_day", "movie_id"],
    )
    charts = KeyedTable(
        warehouse,
        "TrendingCharts",
        f"chart_day date, place int, {counts_ddl}",
        ["chart_day", "place"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = votes.aggregate_ratings(
            batch_df, utc_day("rated_at").alias("vote_day"), "movie_id"
        )
        daily_votes.add(batch_id, daily_totals.drop("rating_sum"))
        charts.upsert(
            batch_id,
            _compute_affected_charts(
                daily_votes, daily_votes.changes(batch_id).select("vote_day").distinct()
            ),
        )

    ratings = votes.filter_valid_ratings(
        read_table_stream(Exports(spark, data_dir), "ratings", warehouse, batches)
    )
    run_available_now(
        warehouse, {"TrendingCharts": ratings.writeStream.foreachBatch(process_batch)}
    )
    return charts.read()


def _compute_affected_charts(
    daily_votes: KeyedTable, vote_days: DataFrame
) -> DataFrame:
    """Recompute the charts whose window includes any of ``vote_days``.

    Valid timestamps span fewer than 50,000 days, which bounds the size of the broadcasts.
    """

    def explode_window_days(day_column: str, direction: int) -> Column:
        return explode(
            array(
                *[
                    date_add(day_column, direction * offset)
                    for offset in range(_CHART_DAYS)
                ]
            )
        )

    chart_days = vote_days.select(
        explode_window_days("vote_day", 1).alias("chart_day")
    ).distinct()
    input_days = chart_days.select(
        explode_window_days("chart_day", -1).alias("vote_day")
    ).distinct()
    weekly_totals = (
        daily_votes.read(matching=broadcast(input_days))
        # Repartition before exploding days into windows to shuffle a seventh as many rows.
        .repartition(get_shuffle_partitions(vote_days), "movie_id")
        .withColumn("chart_day", explode_window_days("vote_day", 1))
        .join(broadcast(chart_days), "chart_day", "left_semi")
        .groupBy("chart_day", "movie_id")
        .agg(F.sum("votes").alias("votes"))
    )
    return top_per_group(
        weekly_totals, ["chart_day"], [desc("votes"), "movie_id"], _CHART_TOP_N
    )
