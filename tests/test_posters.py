import hashlib
import uuid
from collections import Counter, defaultdict
from urllib.parse import unquote

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from reelmart import jobs
from reelmart.imaging.pixels import warp
from reelmart.sources.covers import LiveSite, http_get
from reelmart.sources.files import read_files
from tests import pictures
from tests.odd_rows import day, film
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    capture_executed_plan,
    get_labels_with_poster_urls,
    local_path,
    read_rows,
    readable_images,
    to_row_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "job, arguments",
    [
        (jobs.poster_urls, {"workers": 0}),
        (jobs.poster_urls, {"shard": 5}),
        (jobs.poster_urls, {"shard": -1}),
        (jobs.hash_shards, {"workers": 0}),
        (jobs.poster_download, {"workers": -2}),
    ],
)
def test_rejects_invalid_worker_count_or_shard(spark, job, arguments):
    with pytest.raises(ValueError):
        job(spark, "never read", **arguments)


def test_shards_are_balanced_and_rerun_overwrites_only_target_partition(
    spark, warehouse, tmp_path, many_partitions
):
    duplicate_id_films = [film(1, title=f"Cut {i % 20}") for i in range(60)]
    input_dir = write_tables(
        tmp_path, movies_metadata=[*duplicate_id_films, *map(film, range(2, 42))]
    )
    url_rows = to_row_tuples(jobs.poster_urls(spark, input_dir, warehouse, workers=7))
    assert sorted(row[:2] for row in url_rows) == [
        (index, index * 7 // 100) for index in range(100)
    ]
    stored_df = warehouse.read("DimPosterUrl")
    assert set(warehouse.read("FactMovies").columns) < set(stored_df.columns)
    original_rows = to_row_tuples(stored_df)
    original_files = set(stored_df.inputFiles())

    with pytest.raises(ValueError, match="another number of workers"):
        jobs.poster_urls(spark, input_dir, warehouse, workers=6, shard=2)
    jobs.poster_urls(spark, input_dir, warehouse, workers=7, shard=2)
    assert_rows_equal(warehouse.read("DimPosterUrl"), original_rows)
    assert {
        file.split("/")[-2]
        for file in original_files ^ set(warehouse.read("DimPosterUrl").inputFiles())
    } == {"shard=2"}


def test_rerun_during_outage_preserves_stored_urls_and_records_errors(
    spark, warehouse, tmp_path
):
    def flaky_lookup(imdb_id: str) -> None:
        if imdb_id != "1":
            raise TimeoutError("no answer")

    input_dir = write_tables(tmp_path, movies_metadata=map(film, (1, 2, 3)))
    jobs.poster_urls(
        spark, input_dir, warehouse, workers=3, source=LiveSite("cover-{}".format)
    )
    for shard in (None, 2):
        stored_df = jobs.poster_urls(
            spark,
            input_dir,
            warehouse,
            workers=3,
            shard=shard,
            source=LiveSite(flaky_lookup),
        )
        assert_rows_equal(
            stored_df.select("imdb_id", "poster_url"),
            [("1", None), ("2", "cover-2"), ("3", "cover-3")],
        )
        assert_rows_equal(
            warehouse.read("PosterUrlErrors"),
            [(str(n + 1), "TimeoutError: no answer", n) for n in (1, 2)],
        )

    rerun_df = jobs.poster_shard_rerun(spark, input_dir, warehouse, workers=3)
    assert_rows_equal(
        rerun_df.select("imdb_id", "poster_url"),
        [("1", None), ("2", "cover-2"), ("3", None)],
    )
    assert len(warehouse.read("DimPosterUrl").columns) == 16
    assert warehouse.read("DimPosterUrl").filter("shard = 2").first().title == "Film 3"


def test_incremental_backfill_looks_up_missing_urls_and_new_films(
    spark, warehouse, tmp_path
):
    tables = {
        "movies_metadata": [film(1), film(2)],
        "poster_lookups": [(1, "1", day(1), 200, "first")],
    }
    jobs.poster_backfill(spark, write_tables(tmp_path, **tables), warehouse)
    input_dir = write_tables(tmp_path, movies_metadata=map(film, (1, 2, 3)))
    backfilled_df = jobs.poster_backfill(
        spark, input_dir, warehouse, source=LiveSite("cover-{}".format)
    )
    assert_rows_equal(
        backfilled_df,
        [("1", "first", 1, 1), ("2", "cover-2", 3, 3), ("3", "cover-3", 3, 1)],
    )


def test_each_request_batch_reads_only_its_own_partition(spark):
    ids_df = spark.range(40).selectExpr("string(id) AS imdb_id")
    files = []
    keys = []
    for batch_df in LiveSite(str, instalment_size=10).instalments(ids_df, "imdb_id"):
        files += batch_df.inputFiles()
        keys += to_row_tuples(batch_df)
    assert len(files) == len(set(files)) == 4
    assert_rows_equal(ids_df, keys)


def test_bytes_at_download_location_match_checksum(spark, odd, warehouse):
    downloads_df = jobs.poster_download(spark, odd, warehouse)
    assert_matches_sql(downloads_df.drop("location"), "download_outcomes", odd)
    for row in downloads_df.filter("outcome = 'stored'").collect():
        file_uri, row_index = row.location.split("#")
        content = pq.read_table(local_path(unquote(file_uri)))["image_bytes"][
            int(row_index)
        ].as_py()
        assert hashlib.sha256(content).hexdigest() == row.sha256


def test_live_download_tolerates_failures_and_skips_stored_posters(
    spark, warehouse, tmp_path
):
    input_dir = write_tables(
        tmp_path, movies_metadata=[film(i % 12) for i in range(20)]
    )

    def run_download(
        run_name: str, failing_keys: set[str]
    ) -> tuple[Counter, list[list[str]]]:
        log_dir = tmp_path / run_name
        log_dir.mkdir()

        def fake_request(key: str) -> str:
            (log_dir / uuid.uuid4().hex).write_text(
                f"{key} {TaskContext.get().partitionId()}"
            )
            if key in failing_keys:
                raise TimeoutError(key)
            return key

        source = LiveSite(
            find_cover=lambda key: f"cover-{min(int(fake_request(key)), 9)}",
            download=lambda url: fake_request(url).encode(),
            instalment_size=5,
        )
        downloads = jobs.poster_download(
            spark, input_dir, warehouse, workers=3, source=source
        ).collect()
        return Counter(row.outcome for row in downloads), [
            file.read_text().split() for file in log_dir.iterdir()
        ]

    outcomes, calls = run_download("first", failing_keys={"0", "cover-1"})
    assert outcomes == {"no_cover": 1, "no_file": 1, "stored": 10}
    assert len(calls) == len({key for key, _ in calls}) == 12 + 9
    assert {partition_id for _, partition_id in calls} == {"0", "1", "2"}
    assert_rows_equal(
        warehouse.read("PosterImages").select("error").dropna(),
        [("TimeoutError: cover-1",)],
    )

    outcomes, calls = run_download("second", failing_keys=set())
    assert outcomes == {"stored": 12}
    assert sorted(key for key, _ in calls) == ["0", "1", "cover-0", "cover-1"]


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        http_get("file:///some/local/file")


def test_dataset_stores_poster_bytes_partitioned_by_split_and_genre(
    spark, odd, warehouse, settings, many_partitions
):
    settings(
        {"spark.sql.shuffle.partitions": 16, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    jobs.poster_dataset(spark, odd, warehouse)
    bytes_by_url = {
        row["url"]: row["image_bytes"] for row in read_rows(odd, "poster_files")
    }
    expected = [
        (*label, bytes_by_url[url])
        for *label, url in get_labels_with_poster_urls(odd)
        if bytes_by_url.get(url) is not None
    ]
    assert_rows_equal(
        warehouse.read("PosterDataset").select(
            "genre", "imdb_id", "split", "image_bytes"
        ),
        expected,
    )
    assert local_path(
        warehouse.path("PosterDataset/split=training/genre_folder=Drama")
    ).is_dir()
    assert len(warehouse.read("PosterDataset").inputFiles()) == len(
        {(genre, split) for genre, _, split, _ in expected}
    )


def test_label_distribution_counts_labels_remaining_at_each_stage(spark, odd):
    downloadable_urls = {
        row["url"]
        for row in read_rows(odd, "poster_files")
        if row["image_bytes"] is not None
    }
    images = readable_images(odd, "poster_files")
    counts = defaultdict(int)
    readable_per_split = Counter()
    for genre, _, split, url in get_labels_with_poster_urls(odd):
        counts[genre, split] += np.array(
            [1, url is not None, url in downloadable_urls, url in images]
        )
        readable_per_split[split] += url in images
    expected = [
        (
            *key,
            *stage_counts.tolist(),
            float(stage_counts[3] / readable_per_split[key[1]]),
        )
        for key, stage_counts in counts.items()
    ]
    assert_rows_equal(jobs.label_distribution(spark, odd), expected)


def test_folder_scan_preserves_names_and_records_skipped_files(spark, odd, warehouse):
    downloadable_urls = {
        row["url"]
        for row in read_rows(odd, "poster_files")
        if row["image_bytes"] is not None
    }
    images = readable_images(odd, "poster_files")
    expected = [
        (
            *label,
            images[url].shape[1],
            images[url].shape[0],
            *images[url].mean(axis=(0, 1)).tolist(),
        )
        for *label, url in get_labels_with_poster_urls(odd)
        if url in images
    ]
    assert_rows_equal(jobs.poster_folder_scan(spark, odd, warehouse), expected)
    skip_reasons = [
        row.problem for row in warehouse.read("SkippedPosterFiles").collect()
    ]
    assert len(skip_reasons) == sum(
        url in downloadable_urls - images.keys()
        for *_, url in get_labels_with_poster_urls(odd)
    )
    assert {"no bytes", "cut off", "not a PNG"} <= set(skip_reasons)


def test_folder_scan_reads_user_supplied_directory(spark, warehouse, tmp_path):
    for relative_path in ("test/100% Space Opera/0042.png", "stray.png"):
        (tmp_path / "images" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "images" / relative_path).write_bytes(
            pictures.make_solid_colour_png(1, 2, 3)
        )
    scanned_df = jobs.poster_folder_scan(
        spark, "never read", warehouse, folder=str(tmp_path / "images")
    )
    assert_rows_equal(
        scanned_df, [("100% Space Opera", "0042", "test", 4, 6, 1.0, 2.0, 3.0)]
    )
    assert_rows_equal(
        warehouse.read("SkippedPosterFiles"), [("stray.png", "not in a genre folder")]
    )


def test_read_files_lists_on_executors_and_splits_directory_across_partitions(
    spark, tmp_path
):
    (tmp_path / "training" / "War").mkdir(parents=True)
    for size in range(30):
        (tmp_path / "training" / "War" / str(size)).write_bytes(b"x" * size)
    files_df = read_files(spark, str(tmp_path)).selectExpr(
        "length(content)", "spark_partition_id()"
    )
    sizes, partition_ids = zip(*files_df.collect())
    assert sorted(sizes) == list(range(30)) and len(set(partition_ids)) > 1
    assert not files_df.inputFiles() and "Union" not in capture_executed_plan(files_df)


def test_tensors_match_resized_posters(spark, odd, warehouse):
    images = readable_images(odd, "poster_files")
    summaries = {
        row.url: row for row in jobs.poster_tensors(spark, odd, warehouse).collect()
    }
    pixels_by_url = dict(
        to_row_tuples(warehouse.read("PosterTensors").select("url", "pixels"))
    )
    assert summaries.keys() == images.keys()
    assert {
        row.url for row in warehouse.read("UnreadableImages").collect()
    } == pixels_by_url.keys() - images.keys()
    for url, image in images.items():
        expected = pictures.resize_bilinear(image, 224) / 255
        assert (summaries[url].height, summaries[url].width) == image.shape[:2]
        assert (
            abs(
                expected.reshape(7, 32, 7, 32, 3).mean(axis=(1, 3)).ravel()
                - summaries[url].block_means
            ).max()
            < 0.002
        )
        assert (
            abs(
                np.frombuffer(pixels_by_url[url], np.uint8) / 255 - expected.ravel()
            ).max()
            < 0.002
        )


def test_augmentation_applies_uniform_and_reproducible_random_params(spark, medium):
    images = readable_images(medium, "poster_files")
    variants = to_row_tuples(jobs.poster_augment(spark, medium))
    assert sorted(row[0] for row in variants) == sorted(images)
    for url, _, _, *warp_params, content in variants:
        assert content == warp(images[url], *warp_params).tobytes()
    scaled_params = (
        np.array([row[3:8] for row in variants]) - [-30, 0.8, 0.8, -0.1, -0.1]
    ) / [60, 0.4, 0.4, 0.2, 0.2]
    assert 0 <= scaled_params.min() and scaled_params.max() <= 1
    assert (
        abs(
            np.sort(scaled_params, axis=0)
            - np.linspace(0, 1, len(scaled_params))[:, None]
        ).max()
        < 0.08
    )
    assert abs(np.corrcoef(scaled_params.T) - np.eye(5)).max() < 0.15
    assert np.mean([row[8] for row in variants]) == pytest.approx(0.5, abs=0.07)
    assert_rows_equal(jobs.poster_augment(spark, medium), variants)
    assert not set(to_row_tuples(jobs.poster_augment(spark, medium, seed=1))) & set(
        variants
    )


def profiles(input_dir: str, table: str) -> dict:
    return {
        key: pictures.colour_histogram(image)
        for key, image in readable_images(input_dir, table).items()
    }


def test_approx_similar_posters_meets_recall_threshold(spark, medium):
    poster_histograms = profiles(medium, "poster_files")
    upload_histograms = profiles(medium, "poster_uploads")
    matches_by_upload = defaultdict(list)
    for row in jobs.approx_similar_posters(spark, medium).orderBy("place").collect():
        assert row.distance == pytest.approx(
            np.linalg.norm(
                upload_histograms[row.upload_id] - poster_histograms[row.url]
            ),
            abs=1e-9,
        )
        matches_by_upload[row.upload_id].append((row.distance, row.url))
    assert matches_by_upload.keys() == upload_histograms.keys()
    top_k_hits = []
    for upload_id, matches in matches_by_upload.items():
        assert matches == sorted(set(matches)) and len(matches) == 5
        kth_distance = np.sort(
            np.linalg.norm(
                np.array(list(poster_histograms.values()))
                - upload_histograms[upload_id],
                axis=1,
            )
        )[4]
        top_k_hits += [distance <= kth_distance + 1e-9 for distance, _ in matches]
    assert np.mean(top_k_hits) >= 0.95


def test_style_clusters_are_compact_and_report_distance_to_centroid(
    spark, medium, warehouse
):
    histograms = profiles(medium, "poster_files")
    clusters = defaultdict(list)
    rows = jobs.poster_style_clusters(spark, medium, warehouse).collect()
    for row in rows:
        clusters[row.cluster].append(row)
    assert sorted(row.url for row in rows) == sorted(histograms) and set(
        clusters
    ) <= set(range(20))
    centroids = {
        row.cluster: row.centre for row in warehouse.read("PosterStyles").collect()
    }
    for cluster_id, members in clusters.items():
        expected_centroid = np.mean([histograms[row.url] for row in members], axis=0)
        assert centroids[cluster_id] == pytest.approx(expected_centroid)
        for row in members:
            assert row.cluster_size == len(members)
            assert row.distance == pytest.approx(
                np.linalg.norm(histograms[row.url] - expected_centroid)
            )
    assert sum(row.distance**2 for row in rows) <= 0.7 * np.var(
        list(histograms.values()), axis=0
    ).sum() * len(histograms)


def test_clustering_and_similarity_handle_identical_images(spark, tmp_path):
    solid_png = pictures.make_solid_colour_png(9, 9, 9)
    urls = "gfedcba"
    files = [(url, solid_png) for url in urls]
    uploads = [(1, None, None, solid_png)]
    input_dir = write_tables(tmp_path, poster_files=files, poster_uploads=uploads)
    assert_rows_equal(
        jobs.poster_style_clusters(spark, input_dir), [(url, 0, 7, 0.0) for url in urls]
    )
    assert_rows_equal(
        jobs.approx_similar_posters(spark, input_dir),
        [(1, *ranked_url, 0.0) for ranked_url in enumerate("abcde", 1)],
    )
