"""Feature extraction, training, evaluation and inference for the poster genre classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from reelmart.functions.paths import decode_path
from reelmart.imaging.folders import extract_folder_features
from reelmart.imaging.frames import (
    extract_image_features,
    filter_readable,
    filter_unreadable,
)
from reelmart.imaging.pixels import block_means, resize
from reelmart.models.genre_model import GenreModel
from reelmart.operators.combine import run_concurrently, union_all
from reelmart.operators.skew import skew_join
from reelmart.plans.posters import (
    TEST,
    TRAINING,
    join_labels_to_poster_urls,
    get_files_with_content,
)
from reelmart.posters.labels import write_label_index
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import Scratch, materialize
from reelmart.storage.warehouse import Output, Warehouse

POSTER_EXAMPLES = "PosterExamples"
POSTER_MODEL = "PosterGenreModel"
_IMAGE_SIDE, _THUMBNAIL_SIDE = 36, 6
_ENCODING_SCHEMA = "encoding array<float>"


def _encode_thumbnail(pixels: np.ndarray) -> dict:
    return {
        "encoding": block_means(resize(pixels, _IMAGE_SIDE), _THUMBNAIL_SIDE).astype(
            np.float32
        )
    }


def encode(images: DataFrame) -> DataFrame:
    """Run ``extract_image_features`` to add the model input ``encoding``: a 6x6 RGB thumbnail scaled to [0, 1]."""
    return extract_image_features(images, _encode_thumbnail, _ENCODING_SCHEMA)


def encode_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``extract_folder_features`` on PNG and JPEG files, producing the same ``encoding`` as ``encode``."""
    return extract_folder_features(
        spark, folder, _encode_thumbnail, _ENCODING_SCHEMA, jpeg=True
    )


@dataclass(frozen=True)
class PosterClassifier:
    """A softmax regression over encoded images, saved together with its genre index."""

    model: GenreModel

    @classmethod
    def fit(cls, examples: DataFrame, index: DataFrame) -> PosterClassifier:
        """Fit on the training split of the encoded examples, using the label ``index`` from ``build_genre_index``."""
        train_df = examples.filter(col("split") == TRAINING).withColumn(
            "features", array_to_vector("encoding")
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=0.05, maxIter=30, tol=1e-4
        )
        return cls(GenreModel.fit(train_df, estimator, index))

    def save(self, path: str) -> None:
        """Write the classifier, overwriting any existing one."""
        self.model.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PosterClassifier:
        """Load a classifier written by ``save``."""
        return cls(GenreModel.load(spark, path, LogisticRegressionModel))

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Replace ``encoding`` with ``predicted_genre`` and ``probability``; both are null for a null encoding."""
        # Spark ML fails on null vectors, so substitute a zero vector and discard its prediction.
        features = array_to_vector(
            coalesce("encoding", array_repeat(lit(0.0), 3 * _THUMBNAIL_SIDE**2))
        )
        scored = self.model.predict(encoded.withColumn("features", features))
        masked_cols = {
            name: when(isnotnull("encoding"), col(name))
            for name in ("predicted_genre", "probability")
        }
        return scored.withColumns(masked_cols).drop("encoding")

    def rank_genres(self, encoded: DataFrame, id_col: str) -> DataFrame:
        """Return every genre's ``probability`` and ``genre_rank`` for each readable image, keyed by ``id_col``."""
        return self.model.rank(
            filter_readable(encoded).select(
                id_col, array_to_vector("encoding").alias("features")
            )
        )


def train_poster_classifier(
    exports: Exports, warehouse: Warehouse, model: str | None = None
) -> PosterClassifier:
    """Store the examples, train the classifier on them and save it at ``model``, by default in the warehouse.

    Labels with a readable poster go to ``PosterExamples``, those with another to ``UnreadablePosters``. The classes
    are numbered as in ``LabelIndex``, which is written anew.
    """
    spark = exports.spark
    files = get_files_with_content(exports.images("poster_files"))
    label_cols = ("genre", "imdb_id", "split", "poster_url")

    def with_encodings(labels: DataFrame) -> DataFrame:
        """Join labels to their encodings, decoding only the referenced posters, once each."""
        return skew_join(
            labels, encode(files.join(labels, "poster_url", "left_semi")), "poster_url"
        )

    def write_examples() -> tuple[DataFrame, DataFrame]:
        # Encodings are small and fixed-size, so materializing them is cheaper than rescanning images for the report.
        encoded = scratch.materialize(with_encodings(labels))
        return (
            warehouse.write(
                POSTER_EXAMPLES,
                filter_readable(encoded).select(*label_cols, "encoding"),
            ),
            encoded,
        )

    def train_and_save() -> PosterClassifier:
        classifier = PosterClassifier.fit(examples, index)
        classifier.save(model or warehouse.path(POSTER_MODEL))
        return classifier

    def write_unreadable_report() -> None:
        warehouse.write("UnreadablePosters", filter_unreadable(encoded, *label_cols))

    # Left join to keep labels without a poster, since the label index counts them too.
    labels = materialize(join_labels_to_poster_urls(exports, "left"))
    with Scratch(spark) as scratch:
        (examples, encoded), index = run_concurrently(
            spark, write_examples, lambda: write_label_index(labels, warehouse)
        )
        return run_concurrently(spark, train_and_save, write_unreadable_report)[0]


def saved_poster_classifier(
    exports: Exports, warehouse: Warehouse, model: str | None
) -> PosterClassifier:
    """The classifier saved at ``model``; by default the warehouse's own, which is trained first if it has none."""
    if model is None and not all(
        warehouse.has(f"{POSTER_MODEL}/{subdir}")
        for subdir in ("genres", "classifier/data")
    ):
        train_poster_classifier(exports, warehouse)
    return PosterClassifier.load(exports.spark, model or warehouse.path(POSTER_MODEL))


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """Return the example count and genre prediction accuracy for each ``split``."""
    is_correct = (col("genre") == col("predicted_genre")).cast("double")
    return predictions.groupBy("split").agg(
        count("*").alias("examples"), avg(is_correct).alias("accuracy")
    )


def _predict_examples(warehouse: Warehouse, classifier: PosterClassifier) -> DataFrame:
    return classifier.predict(warehouse.read(POSTER_EXAMPLES).drop("poster_url"))


def poster_genre_model(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Train and save the poster classifier, and return its prediction for every training and test example.

    Writes ``PosterPredictions`` (empty without training data), ``TrainingExamplesPerGenre`` and ``PosterAccuracy``.
    A multi-genre film yields one example per genre, all with the same image, so accuracy cannot approach 1.
    """
    warehouse = Warehouse.at(spark, output)
    classifier = train_poster_classifier(Exports(spark, data_dir), warehouse, model)
    scored = _predict_examples(warehouse, classifier)
    predictions = warehouse.write(
        "PosterPredictions", scored if classifier.model.classifier else scored.limit(0)
    )
    genre_counts = classifier.model.examples_per_genre()
    warehouse.write_all(
        {
            "TrainingExamplesPerGenre": genre_counts,
            "PosterAccuracy": accuracy_by_split(predictions),
        }
    )
    return predictions


def poster_class_report(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Train the poster classifier and report its precision and recall per split and genre.

    Writes each split's confusion matrix to ``PosterConfusion``. Without training examples all genres are equally
    likely, so every test prediction falls back to the genre name that sorts first.
    """
    warehouse = Warehouse.at(spark, output)
    scored = _predict_examples(
        warehouse, train_poster_classifier(Exports(spark, data_dir), warehouse)
    )
    predicted_genre = coalesce(
        "predicted_genre",
        warehouse.read(POSTER_EXAMPLES).select(F.min("genre")).scalar(),
    )
    predictions = warehouse.write(
        "PosterPredictions", scored.withColumn("predicted_genre", predicted_genre)
    )
    confusion = predictions.groupBy("split", "genre", "predicted_genre").agg(
        count("*").alias("examples")
    )
    confusion = warehouse.write("PosterConfusion", confusion)

    examples = col("examples")
    is_correct = col("genre") == col("predicted_genre")
    partial_counts = [
        confusion.select(explode(lit([TRAINING, TEST])).alias("split"), "genre"),
        confusion.select(
            "split",
            "genre",
            examples.alias("support"),
            when(is_correct, examples).alias("correct"),
        ),
        confusion.select(
            "split", col("predicted_genre").alias("genre"), examples.alias("predicted")
        ),
    ]
    count_aggs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("support", "predicted", "correct")
    ]
    split_window = Window.partitionBy("split")
    metrics = {
        "genre_precision": try_divide("correct", "predicted"),
        "genre_recall": try_divide("correct", "support"),
        "split_accuracy": try_divide(
            F.sum("correct").over(split_window), F.sum("support").over(split_window)
        ),
    }
    return (
        union_all(partial_counts)
        .groupBy("split", "genre")
        .agg(*count_aggs)
        .withColumns(metrics)
    )


def predict_poster_genres(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Rank all genres by probability for each uploaded poster, using the classifier saved at ``model``.

    Uploads that cannot be decoded are listed in ``UnreadableUploads``.
    """
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    classifier = saved_poster_classifier(exports, warehouse, model)
    uploads = exports.images("poster_uploads").select("upload_id", "image_bytes")
    uploads = materialize(encode(uploads))
    warehouse.write("UnreadableUploads", filter_unreadable(uploads, "upload_id"))
    return classifier.rank_genres(uploads, "upload_id")


def predict_files(spark: SparkSession, images: str, model: str) -> DataFrame:
    """Rank genres for a PNG or JPEG file or folder. Each unreadable file gets one row with the error in ``problem``."""
    encoded = encode_folder(spark, images).withColumn("file", decode_path("names"))
    ranked = PosterClassifier.load(spark, model).rank_genres(encoded, "file")
    return union_all([ranked, filter_unreadable(encoded, "file")]).orderBy(
        "file", "genre_rank"
    )
