"""End-to-end tests for the jobs and the corpus pipeline, using the supplied tables and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmart.llm import jobs
from reelmart.plans.statements import load_statement
from tests.support import (
    assert_rows_equal,
    read_rows,
    to_row_tuples,
    get_supplied_data_dir,
)

TABLES = ("documents", "labels", "benchmark", "pages")
SQL_SPECIFIED_JOBS = [
    jobs.exact_copies,
    jobs.repeated_spans,
    jobs.benchmark_overlap,
    jobs.archived_pages,
]
MODEL_JOBS = [jobs.toxicity_scores, jobs.quality_scores, jobs.document_languages]


def copy_tables(source: str, folder, **overrides: list[dict]) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        table = (
            pa.Table.from_pylist(overrides[name], table.schema)
            if name in overrides
            else table
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Return the path to a copy of the smallest supplied dataset with null and duplicate texts added."""
    source = get_supplied_data_dir("sf0.001")
    docs = read_rows(source, "documents")
    pages = read_rows(source, "pages")
    docs += [
        {"doc_id": -1},
        {"doc_id": -2, "text": " "},
        {"doc_id": 900, "text": f"\t{docs[0]['text']}  more \n "},
    ]
    pages += [
        {"page_id": -1},
        {"page_id": -2, "html": ""},
        pages[0] | {"page_id": 9_000},
    ]
    return copy_tables(
        source, tmp_path_factory.mktemp("small"), documents=docs, pages=pages
    )


@pytest.mark.parametrize("job", SQL_SPECIFIED_JOBS)
def test_job_matches_reference_sql(spark, small, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{small}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(load_statement(job.__name__)))
    actual_df = job(spark, small)
    assert actual_df.columns == expected.schema.names
    assert_rows_equal(actual_df, to_row_tuples(expected))


@pytest.mark.parametrize(
    "job, table, label, guess, folds, fold, accuracy",
    [
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 4, 2, 0.92),
        (jobs.quality_scores, "labels", "quality", "predicted", 3, 1, 0.98),
        (jobs.document_languages, "documents", "lang", "lang_pred", 3, 1, 0.97),
    ],
)
def test_classifiers_are_accurate_on_held_out_fold_without_label_leakage(
    spark, medium, tmp_path, job, table, label, guess, folds, fold, accuracy
):
    rows = read_rows(medium, table)
    held_out = {
        row["doc_id"]: row[label]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold
    }
    wrong_labels = {
        doc_id: "xx" if label == "lang" else 1 - true_label
        for doc_id, true_label in held_out.items()
    }
    poisoned_rows = [
        row | {label: wrong_labels.get(row["doc_id"], row[label])} for row in rows
    ]
    predictions = {
        row.doc_id: row
        for row in job(
            spark, copy_tables(medium, tmp_path, **{table: poisoned_rows})
        ).collect()
    }
    assert len(predictions) == len(read_rows(medium, "documents")) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {
        row["doc_id"] for row in rows if predictions[row["doc_id"]].held_out
    } == held_out.keys()
    assert (
        np.mean(
            [
                predictions[doc_id][guess] == true_label
                for doc_id, true_label in held_out.items()
            ]
        )
        >= accuracy
    )


def test_each_pipeline_stage_drops_only_expected_documents(
    spark, small, tmp_path, monkeypatch
):
    docs = read_rows(small, "documents")
    labels = read_rows(small, "labels")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    source_texts = sorted(
        {row["text"] for row in docs if row["doc_id"] in high_quality_ids}, key=len
    )[-12::3]
    # Reverse the word order so these texts resemble the corpus without duplicating any of it.
    clean_texts = [" ".join(text.split(" ")[::-1][:400]) for text in source_texts]
    bad_text_by_stage = {
        "quality": "$$$ ".join(clean_texts[0].upper().split()),
        "exact_dedup": clean_texts[1].replace(" ", "", 1),
        "near_dedup": f"{clean_texts[2]} Onest rein.",
        "decontamination": f"{clean_texts[3][:700]} {read_rows(small, 'benchmark')[0]['text']}",
    }
    bad_id_by_stage = {
        name: doc_id for doc_id, name in enumerate(bad_text_by_stage, 2_000)
    }
    injected_rows = [
        *enumerate(clean_texts, 1_000),
        *((bad_id_by_stage[name], text) for name, text in bad_text_by_stage.items()),
    ]
    folder = copy_tables(
        small,
        tmp_path,
        documents=docs + [{"doc_id": n, "text": text} for n, text in injected_rows],
    )

    def spy_on_stage(stage):
        def run(spark, docs, folder):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_input_ids.append(
                {row.doc_id for row in docs.filter("doc_id >= 1000").collect()}
            )
            return stage(spark, docs, folder)

        return run

    stage_input_ids = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).filter("doc_id >= 1000").collect()
    }
    assert [
        before - after for before, after in zip(stage_input_ids, stage_input_ids[1:])
    ] == [{doc_id} for doc_id in bad_id_by_stage.values()]
    assert packed_ids == {1_000, 1_001, 1_002, 1_003}


def test_every_job_runs_on_empty_tables(spark, small, tmp_path):
    folder = copy_tables(small, tmp_path, **dict.fromkeys(TABLES, []))
    all_jobs = [
        corpus_pipeline.run,
        jobs.near_copies,
        *SQL_SPECIFIED_JOBS,
        *MODEL_JOBS,
        jobs.stored_tokens,
        jobs.packed_pieces,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, folder).collect(), all_jobs))
