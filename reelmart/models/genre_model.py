"""A Spark ML classifier bundled with its mapping from class index to genre."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_sort,
    arrays_zip,
    broadcast,
    col,
    count,
    lit,
    posexplode,
    struct,
    transform,
)

from reelmart.operators.combine import run_concurrently
from reelmart.plans.posters import build_genre_index
from reelmart.storage import filesystem
from reelmart.storage.scratch import materialize

# Every task holds the weights of all classes in memory, so reject catalogues with more genres than this.
MOST_GENRES = 10_000


@dataclass(frozen=True)
class GenreModel:
    """Predicts genres from a ``features`` vector, with one class per genre.

    ``genres`` maps each ``genre`` to its class index (``class_num``) and its number of training ``examples``.
    ``learnt`` lists genre names by class index, with ``None`` for genres without examples, which are never predicted.
    If the training set is empty, ``classifier`` is ``None`` and predictions are null.
    """

    genres: DataFrame
    learnt: list[str | None]
    classifier: ProbabilisticClassificationModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        estimator: ProbabilisticClassifier,
        index: DataFrame | None = None,
    ) -> GenreModel:
        """Train on rows of ``features`` and ``genre``; a multi-genre film contributes one example per genre.

        ``index`` is a label index from ``build_genre_index``, built from the examples by default. Only pass one with
        additional genres if the estimator supports unused class indices, as logistic regression does.
        """
        counts = examples.groupBy("genre").agg(count("*").alias("examples"))
        label_index = (index or build_genre_index(examples)).select(
            "genre", "class_num"
        )
        genres = materialize(
            label_index.join(counts, "genre", "left").fillna(0, "examples")
        )
        trained_genres = _get_trained_genres(genres)
        # Safe to broadcast: ``_get_trained_genres`` has already checked the row count.
        labelled = examples.join(broadcast(genres), "genre").select(
            "features", col("class_num").alias("label")
        )
        return cls(
            genres,
            trained_genres,
            estimator.fit(labelled) if _has_examples(trained_genres) else None,
        )

    def save(self, path: str) -> None:
        """Write the classifier and its genres, overwriting any existing model."""
        writes = [
            lambda: filesystem.create_writer(self.genres).parquet(
                f"{path}/genres", "overwrite"
            )
        ]
        if self.classifier:
            writes.append(
                lambda: self.classifier.write().overwrite().save(f"{path}/classifier")
            )
        run_concurrently(self.genres.sparkSession, *writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str, kind: type[MLReadable]) -> GenreModel:
        """Load a model written by ``save``. ``kind`` is the classifier's Spark ML model class."""
        genres = spark.read.schema(
            "genre string, class_num int, examples bigint"
        ).parquet(f"{path}/genres")
        trained_genres = _get_trained_genres(genres)
        return cls(
            genres,
            trained_genres,
            kind.load(f"{path}/classifier") if _has_examples(trained_genres) else None,
        )

    def examples_per_genre(self) -> DataFrame:
        """Return the number of ``examples`` for each ``genre`` seen in training."""
        return self.genres.filter(col("examples") > 0).select("genre", "examples")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted_genre`` and its ``probability``, breaking ties by ascending name."""
        return (
            self._with_chances(rows)
            .withColumn("best", array_min("chances"))
            .select(
                *rows.drop("features").columns,
                col("best.genre").alias("predicted_genre"),
                (-col("best.negated")).alias("probability"),
            )
        )

    def rank(self, rows: DataFrame) -> DataFrame:
        """Explode each row by trained ``genre``, replacing ``features`` with ``probability`` and ``genre_rank``."""
        other_cols = rows.drop("features").columns
        ranked = self._with_chances(rows).select(
            *other_cols, posexplode(array_sort("chances")).alias("index", "chance")
        )
        probability = (-col("chance.negated")).alias("probability")
        return ranked.select(
            *other_cols,
            "chance.genre",
            probability,
            (col("index") + 1).alias("genre_rank"),
        )

    def _with_chances(self, rows: DataFrame) -> DataFrame:
        """Add ``chances``: each trained genre's ``negated`` probability and name, so the most likely sorts first."""
        if not self.classifier:
            return rows.withColumn(
                "chances",
                lit(None).cast("array<struct<negated: double, genre: string>>"),
            )
        genre_names = lit(self.learnt).cast("array<string>").alias("genre")
        classes = arrays_zip(
            vector_to_array(col("probability")).alias("weight"), genre_names
        )
        scored = self.classifier.transform(rows).withColumn(
            "known", F.filter(classes, lambda c: c.genre.isNotNull())
        )

        def normalize_and_negate(total: Column) -> Column:
            return transform(
                "known", lambda c: struct((-c.weight / total).alias("negated"), c.genre)
            )

        genre_scores = aggregate(
            "known", lit(0.0), lambda acc, c: acc + c.weight, normalize_and_negate
        )
        return scored.withColumn("chances", genre_scores)


def _get_trained_genres(genres: DataFrame) -> list[str | None]:
    rows = genres.orderBy("class_num").take(MOST_GENRES + 1)
    if len(rows) > MOST_GENRES:
        raise ValueError(
            f"there are more than {MOST_GENRES} genres; clean the genre names before training"
        )
    return [row.genre if row.examples else None for row in rows]


def _has_examples(trained_genres: list[str | None]) -> bool:
    return any(genre is not None for genre in trained_genres)
