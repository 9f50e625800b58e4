from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector

from reelmart import jobs
from reelmart.cli import main
from reelmart.models.poster_classifier import predict_files
from reelmart.storage.warehouse import Warehouse
from tests import pictures
from tests.odd_rows import day, film
from tests.support import (
    assert_rows_equal,
    get_labels_with_poster_urls,
    read_rows,
    readable_images,
    to_row_tuples,
    write_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def trained(spark, medium, tmp_path_factory):
    """Return a warehouse containing a trained poster genre classifier."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    jobs.poster_genre_model(spark, medium, warehouse)
    return warehouse


def examples(data_dir: str) -> list[tuple]:
    return [
        tuple(label)
        for *label, url in get_labels_with_poster_urls(data_dir)
        if url in readable_images(data_dir, "poster_files")
    ]


def majority_class_accuracy(data_dir: str) -> float:
    """Return the test accuracy of always predicting the most frequent training genre."""
    majority_genre = Counter(
        genre for genre, _, split in examples(data_dir) if split == "training"
    ).most_common(1)[0][0]
    return np.mean(
        [
            genre == majority_genre
            for genre, _, split in examples(data_dir)
            if split == "test"
        ]
    )


def test_classifier_beats_majority_class_baseline_and_reports_metrics(medium, trained):
    predictions = trained.read("PosterPredictions").collect()
    assert_rows_equal([row[:3] for row in predictions], examples(medium))
    assert all(0 < row.probability <= 1 for row in predictions)
    assert len({(row.imdb_id, *row[3:]) for row in predictions}) == len(
        {row.imdb_id for row in predictions}
    )
    accuracy = np.mean(
        [row.genre == row.predicted_genre for row in predictions if row.split == "test"]
    )
    assert accuracy >= majority_class_accuracy(medium) + 0.05
    assert trained.read("PosterAccuracy").filter(
        "split = 'test'"
    ).first().accuracy == pytest.approx(accuracy)
    training_counts = Counter(
        row.genre for row in predictions if row.split == "training"
    )
    assert_rows_equal(trained.read("TrainingExamplesPerGenre"), training_counts.items())
    assert trained.read("UnreadablePosters").count() > 0


def test_class_report_matches_predictions(spark, odd, warehouse):
    report = jobs.poster_class_report(spark, odd, warehouse)
    predictions = to_row_tuples(
        warehouse.read("PosterPredictions").select("split", "genre", "predicted_genre")
    )
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(split, genre) for genre, _, split in examples(odd)],
    )
    assert_rows_equal(
        warehouse.read("PosterConfusion"),
        [(*key, count) for key, count in Counter(predictions).items()],
    )
    expected = []
    for split in ("training", "test"):
        pairs = [row[1:] for row in predictions if row[0] == split]
        accuracy = sum(label == prediction for label, prediction in pairs) / len(pairs)
        for genre in {row[1] for row in predictions}:
            support, predicted = (
                sum(pair[index] == genre for pair in pairs) for index in (0, 1)
            )
            correct = pairs.count((genre, genre))
            precision, recall = (
                correct / count if count else None for count in (predicted, support)
            )
            expected.append(
                (split, genre, support, predicted, correct, precision, recall, accuracy)
            )
    assert_rows_equal(report, expected)


def test_saved_model_ranks_genres_for_uploads_without_catalogue(
    spark, medium, trained, warehouse, tmp_path
):
    uploads = read_rows(medium, "poster_uploads")
    data_dir = write_tables(tmp_path, poster_uploads=uploads)
    ranked = defaultdict(list)
    scores = jobs.predict_poster_genres(
        spark, data_dir, warehouse, model=trained.path("PosterGenreModel")
    )
    for row in scores.orderBy("genre_rank").collect():
        ranked[row.upload_id].append((-row.probability, row.genre))
    assert ranked.keys() == readable_images(medium, "poster_uploads").keys()
    assert warehouse.read("UnreadableUploads").count() == len(uploads) - len(ranked)
    classes = sorted(
        {genre for genre, _, split in examples(medium) if split == "training"}
    )
    for genres in ranked.values():
        assert (
            genres == sorted(genres) and sorted(genre for _, genre in genres) == classes
        )
        assert sum(neg_probability for neg_probability, _ in genres) == pytest.approx(
            -1
        )

    images = {
        row["url"]: row["image_bytes"] for row in read_rows(medium, "poster_files")
    }
    labels = defaultdict(set)
    for genre, _, _, url in get_labels_with_poster_urls(medium):
        labels[images.get(url)].add(genre)
    labelled_uploads = [
        row
        for row in uploads
        if row["upload_id"] in ranked and row["image_bytes"] in labels
    ]
    assert (
        np.mean(
            [
                ranked[row["upload_id"]][0][1] in labels[row["image_bytes"]]
                for row in labelled_uploads
            ]
        )
        >= 0.5
    )


def test_streaming_matches_batch_and_scores_each_upload_once(
    spark, odd, trained, warehouse, tmp_path
):
    uploads = read_rows(odd, "poster_uploads")
    model_path = trained.path("PosterGenreModel")
    for part in range(2):
        write_rows(
            tmp_path / "poster_uploads.parquet" / f"{part}.parquet",
            "poster_uploads",
            uploads[part::2],
        )
        scores = jobs.stream_poster_scoring(
            spark, str(tmp_path), warehouse, model=model_path
        )
    batch_predictions = (
        jobs.predict_poster_genres(spark, odd, model=model_path)
        .filter("genre_rank = 1")
        .collect()
    )
    expected = {
        row.upload_id: (True, row.genre, row.probability) for row in batch_predictions
    }
    assert_rows_equal(
        scores,
        [
            (row["upload_id"], *expected.get(row["upload_id"], (False, None, None)))
            for row in uploads
        ],
    )


def test_cli_scores_single_poster(spark, trained, tmp_path):
    (tmp_path / "poster.png").write_bytes(pictures.make_solid_colour_png(200, 30, 200))
    output_path = str(tmp_path / "result")
    main(
        [
            "predict",
            str(tmp_path / "poster.png"),
            "--model",
            trained.path("PosterGenreModel"),
            "--save",
            output_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_path).groupBy("file").sum("probability"),
        [("poster.png", 1.0)],
    )


@pytest.mark.parametrize(
    "covered, expected",
    [("1", (None, None)), ("5", ("War", 1.0))],
    ids=["none", "one example"],
)
def test_scoring_handles_zero_or_one_training_example(
    spark, warehouse, tmp_path, covered, expected
):
    image = pictures.make_solid_colour_png(9, 9, 9)
    data_dir = write_tables(
        tmp_path,
        movies_metadata=[film(movie_id, "War") for movie_id in range(1, 6)],
        poster_lookups=[(1, covered, day(1), 200, "cover")],
        poster_files=[("cover", image)],
        poster_uploads=[(1, None, day(1), image)],
    )
    assert jobs.poster_genre_model(spark, data_dir, warehouse).count() == (
        covered == "5"
    )
    assert_rows_equal(
        jobs.stream_poster_scoring(spark, data_dir, warehouse), [(1, True, *expected)]
    )


def test_genre_ties_are_broken_alphabetically(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies_metadata=[film(1, "War", "Drama")],
        poster_lookups=[(1, "1", day(1), 200, "cover")],
        poster_files=[("cover", pictures.make_solid_colour_png(9, 9, 9))],
    )
    expected = [(genre, "1", "training", "Drama", 0.5) for genre in ("War", "Drama")]
    assert_rows_equal(jobs.poster_genre_model(spark, data_dir), expected)


def test_label_index_decodes_saved_model_predictions(spark, medium, trained):
    classifier = LogisticRegressionModel.load(
        trained.path("PosterGenreModel/classifier")
    )
    scored_df = classifier.transform(
        trained.read("PosterExamples").withColumn(
            "features", array_to_vector("encoding")
        )
    )
    genres = {
        row.class_num: row.genre for row in jobs.label_index(spark, medium).collect()
    }
    decoded = [
        (imdb_id, genres[index])
        for imdb_id, index in scored_df.select("imdb_id", "prediction").collect()
    ]
    assert_rows_equal(
        trained.read("PosterPredictions").select("imdb_id", "predicted_genre"), decoded
    )


def test_class_report_counts_test_examples_when_training_set_is_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies_metadata=[film(movie_id, "War") for movie_id in range(1, 6)],
        poster_lookups=[(1, "1", day(1), 200, "cover")],
        poster_files=[("cover", pictures.make_solid_colour_png(9, 9, 9))],
    )
    expected = [
        ("test", "War", 1, 1, 1, 1.0, 1.0, 1.0),
        ("training", "War", 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(jobs.poster_class_report(spark, data_dir), expected)


def test_training_from_exported_folder_matches_training_from_catalogue(
    spark, medium, trained
):
    scored = jobs.train_from_poster_folder(spark, medium).collect()
    expected = {
        row[:3]: row.predicted_genre
        for row in trained.read("PosterPredictions").collect()
    }
    assert {row[:3] for row in scored if row.usable} == expected.keys()
    assert (
        np.mean(
            [row.predicted_genre == expected[row[:3]] for row in scored if row.usable]
        )
        > 0.97
    )
    assert {row[-2:] for row in scored if not row.usable} == {(None, None)}
    assert {(row.class_num, row.genre) for row in scored} == set(
        enumerate(sorted({row.genre for row in scored}))
    )


def png_to_jpeg(spark, png: bytes) -> bytes:
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = java_io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(java_io.ByteArrayInputStream(png)), "jpg", output_stream
    )
    return bytes(output_stream.toByteArray())


def test_trains_and_scores_on_mixed_jpeg_and_png_folder(spark, warehouse, tmp_path):
    red = pictures.make_solid_colour_png(220, 20, 20)
    blue = pictures.make_solid_colour_png(20, 20, 220)
    grey = pictures.encode(np.full((5, 5, 1), 120), colour=0)
    files = {
        "training/War/1.png": png_to_jpeg(spark, red),
        "training/Sea tale/2.jpg": blue,
        "training/Noir/3.jpeg": png_to_jpeg(spark, grey),
        "test/War/4.jpg": red,
        "test/Sea tale/5.jpg": png_to_jpeg(spark, blue),
        "test/Lost/6.jpg": png_to_jpeg(spark, blue)[:40],
        "test/Noir/7.jpg": b"",
        "stray.jpg": red,
    }
    for name, content in files.items():
        (tmp_path / "images" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "images" / name).write_bytes(content)
    image_dir = str(tmp_path / "images")
    model_path = str(tmp_path / "model")
    scored = jobs.train_from_poster_folder(
        spark, "never read", warehouse, folder=image_dir, model=model_path
    )
    assert to_row_tuples(
        scored.orderBy("imdb_id").select("class_num", "predicted_genre")
    ) == [
        *[(3, "War"), (2, "Sea tale"), (1, "Noir")],
        *[(3, "War"), (2, "Sea tale"), (0, None), (1, None)],
    ]
    skip_reasons = sorted(
        row.problem for row in warehouse.read("FolderSkippedFiles").collect()
    )
    assert skip_reasons == ["damaged JPEG", "no bytes", "not in a genre folder"]
    assert_rows_equal(
        warehouse.read("FolderAccuracy"), [("training", 3, 1.0), ("test", 2, 1.0)]
    )
    ranked = predict_files(
        spark, f"{image_dir}/test/Sea tale/5.jpg", model_path
    ).collect()
    assert len(ranked) == 3 and ranked[0].genre == "Sea tale"
    assert (
        jobs.poster_folder_scan(
            spark, "never read", warehouse, folder=image_dir
        ).count()
        == 2
    )
