"""Train the poster classifier on a labelled image folder instead of the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, isnotnull, isnull

from reelmart.imaging.frames import filter_readable, filter_unreadable
from reelmart.models.poster_classifier import (
    PosterClassifier,
    accuracy_by_split,
    encode_folder,
)
from reelmart.plans.posters import build_genre_index
from reelmart.posters.dataset import export_poster_folder, with_labels_from_path
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse


def train_from_poster_folder(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    folder: str | None = None,
    model: str | None = None
) -> DataFrame:
    """Train the genre classifier on a ``split/genre/file`` tree of JPEG or PNG posters and score all its files.

    The classifier is fitted on the ``training`` split and saved to ``model`` (default: ``FolderGenreModel``). Its label
    index covers every genre in the folder. If ``folder`` is omitted, the catalogue's posters are exported first;
    otherwise ``data_dir`` is not read. Writes and returns ``FolderPredictions``, and also writes the reports
    ``FolderSkippedFiles``, ``FolderExamplesPerGenre`` and ``FolderAccuracy``.
    """
    warehouse = Warehouse.at(spark, output)
    folder = folder or export_poster_folder(Exports(spark, data_dir), warehouse)
    files = with_labels_from_path(encode_folder(spark, folder))
    labelled = files.filter(isnotnull("genre"))
    classifier = PosterClassifier.fit(
        filter_readable(labelled), build_genre_index(labelled)
    )
    classifier.save(model or warehouse.path("FolderGenreModel"))

    indexed = labelled.join(broadcast(classifier.model.genres), "genre").withColumn(
        "usable", isnull("problem")
    )
    scored = classifier.predict(
        indexed.select("genre", "imdb_id", "split", "class_num", "usable", "encoding")
    )
    predictions = warehouse.write("FolderPredictions", scored)
    warehouse.write_all(
        {
            "FolderSkippedFiles": filter_unreadable(files, "path"),
            "FolderExamplesPerGenre": classifier.model.examples_per_genre(),
            "FolderAccuracy": accuracy_by_split(predictions.filter("usable")),
        }
    )
    return predictions
