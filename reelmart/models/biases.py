"""Baseline rating predictor: global mean plus film bias plus user bias."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest, least, lit, zeroifnull

from reelmart.arguments import require_at_least
from reelmart.operators.combine import single_row
from reelmart.operators.skew import skew_join
from reelmart.operators.tiles import Tile, tiled
from reelmart.plans.votes import HIGHEST_RATING, LOWEST_RATING
from reelmart.storage.scratch import Scratch, materialize
from reelmart.storage.warehouse import Warehouse

# Regularization: shrink each bias towards zero by adding this many pseudo-ratings with zero residual.
_FILM_DAMPING, _USER_DAMPING = 10, 5
_ITERATIONS_PER_CHECKPOINT = 5
_USER_SCHEMA = "user_id bigint, votes bigint, plain_mean double, user_bias double"
_TABLES = ("RatingMean", "FilmBiases", "UserBiases")


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean``, a ``film_bias`` table keyed by ``movie_id`` and a ``user_bias`` table by ``user_id``."""

    mean: float
    films: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, iterations: int) -> BiasModel:
        """Fit film and user biases to materialized ratings by alternating updates, with user biases initially zero."""
        require_at_least(1, iterations=iterations)
        mean = ratings.agg(avg("rating")).first()[0] or 0.0
        film_bias = (col("residual") / (col("votes") + _FILM_DAMPING)).alias(
            "film_bias"
        )
        raw_mean = (col("rating_sum") / col("votes")).alias("plain_mean")
        with tiled(
            ratings.select("movie_id", "user_id", "rating").toDF(
                "item", "group", "rating"
            )
        ) as tiles:
            biases, scratch = tiles.items, Scratch(ratings.sparkSession)
            for iteration in range(1, iterations + 1):
                aggregate_tile = partial(
                    _partial_film_sums, mean=mean, unbiased=iteration == 1
                )
                sums = tiles.sum_by_item(
                    biases,
                    aggregate_tile,
                    "votes bigint, rating_sum double, residual double",
                )
                films = sums.select("item", "votes", raw_mean, film_bias)
                if (
                    iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    films = scratch.replace(films)
                biases = films.select("item", "film_bias")
            users = tiles.apply(
                biases, partial(_fit_user_biases, mean=mean), _USER_SCHEMA
            )
            return cls(
                mean, films.withColumnRenamed("item", "movie_id"), materialize(users)
            )

    def save(self, warehouse: Warehouse) -> None:
        """Write the model as the tables ``RatingMean``, ``FilmBiases`` and ``UserBiases``."""
        dfs = (single_row(warehouse.spark, mean=self.mean), self.films, self.users)
        warehouse.write_all(dict(zip(_TABLES, dfs)))

    @classmethod
    def load(cls, warehouse: Warehouse) -> BiasModel:
        """Load a model written by ``save``."""
        mean_df, films, users = map(warehouse.read, _TABLES)
        return cls(mean_df.first()["mean"], films, users)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to (``user_id``, ``movie_id``) pairs. Unseen users and films get zero bias."""
        joined = skew_join(
            skew_join(pairs, self.films, "movie_id", "left"),
            self.users,
            "user_id",
            "left",
        )
        prediction = self.mean + zeroifnull("film_bias") + zeroifnull("user_bias")
        clipped = least(greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        return joined.select(*pairs.columns, clipped.alias("predicted_rating"))


def _fit_user_biases(tile: Tile, mean: float) -> dict:
    """Compute the vote count, mean rating and bias of each user in a tile, holding film biases fixed."""
    rating = tile.column("rating")
    votes = tile.group_sums()
    bias = tile.group_sums(rating - mean - tile.value("film_bias")) / (
        votes + _USER_DAMPING
    )
    return {
        "user_id": tile.groups,
        "votes": votes,
        "plain_mean": tile.group_sums(rating) / votes,
        "user_bias": bias,
    }


def _partial_film_sums(
    tile: Tile, mean: float, unbiased: bool
) -> dict[str, np.ndarray]:
    """Compute a tile's partial sums per film. User biases are zero if ``unbiased``, otherwise refitted first."""
    rating = tile.column("rating")
    residual = (
        rating
        - mean
        - (0 if unbiased else _fit_user_biases(tile, mean)["user_bias"][tile.group_at])
    )
    return {
        "votes": tile.item_sums(),
        "rating_sum": tile.item_sums(rating),
        "residual": tile.item_sums(residual),
    }
