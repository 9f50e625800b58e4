"""Daily pipeline: build the cast bridge and star schema, resolve poster URLs, then train the classifier."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from reelmart.models.poster_classifier import POSTER_EXAMPLES, train_poster_classifier
from reelmart.operators.combine import single_row, union_all
from reelmart.posters.download import poster_download, with_downloaded_posters
from reelmart.posters.urls import (
    DEFAULT_WORKERS,
    POSTER_URLS,
    validate_workers,
    poster_urls,
)
from reelmart.sources.covers import CoverSource, RecordedCoverSource
from reelmart.sources.exports import Exports
from reelmart.star.bridges import CAST_BRIDGE
from reelmart.star.build import STAR_BRIDGES, build_star_tables
from reelmart.star.facts import FACT_MOVIES
from reelmart.storage.warehouse import Output, Warehouse

_PROGRESS_TABLE = "DailyProgress"
_STAGE_OF_OUTPUT = {
    FACT_MOVIES: 1,
    **{bridge.table: 1 for bridge in (*STAR_BRIDGES, CAST_BRIDGE)},
    POSTER_URLS: 2,
    POSTER_EXAMPLES: 3,
}


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    run_date: date | None = None,
    workers: int = DEFAULT_WORKERS,
    source: CoverSource | None = None,
) -> DataFrame:
    """Rebuild the star schema, poster URLs and classifier in that order; return each table's row count.

    A failed stage raises, so later stages do not run. ``DailyProgress`` checkpoints the last finished stage: a
    rerun for the same date (by default today in UTC) resumes from there, while a different date starts over.
    If ``source`` is given, missing posters are downloaded from it and the recorded poster tables are not needed.
    """
    validate_workers(workers)
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    run_date = run_date or datetime.now(timezone.utc).date()
    row_counts: dict[str, int] = {}

    def get_exports_with_posters() -> Exports:
        return with_downloaded_posters(data_dir, warehouse) if source else exports

    def build_star_schema() -> None:
        tables = {CAST_BRIDGE.table: CAST_BRIDGE.rows(exports)} | build_star_tables(
            exports
        )
        row_counts.update(_write_and_count(warehouse, tables))

    def resolve_poster_urls() -> None:
        if source:
            poster_download(spark, data_dir, warehouse, workers=workers, source=source)
        poster_urls(
            spark,
            data_dir,
            warehouse,
            workers=workers,
            source=RecordedCoverSource(get_exports_with_posters()),
        )

    def train_classifier() -> None:
        train_poster_classifier(get_exports_with_posters(), warehouse)

    stages = (build_star_schema, resolve_poster_urls, train_classifier)
    finished_stages = _resume_progress(warehouse, run_date)
    for stage_number, stage in enumerate(stages[finished_stages:], finished_stages + 1):
        stage()
        _save_progress(warehouse, run_date, stage_number)
    return union_all(
        _summarize_table(warehouse, table, row_counts.get(table))
        for table in _STAGE_OF_OUTPUT
    )


def _write_and_count(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> dict[str, int]:
    """Create or replace the tables and return the row counts observed during the write."""
    observations = {table: Observation() for table in tables}
    row_count = count("*").alias("row_count")
    warehouse.write_all(
        {
            table: df.observe(observations[table], row_count)
            for table, df in tables.items()
        }
    )
    return {
        table: observation.get["row_count"]
        for table, observation in observations.items()
    }


def _summarize_table(
    warehouse: Warehouse, table: str, row_count: int | None
) -> DataFrame:
    """Build the table's summary row, scanning the table only if this run has not already counted it."""
    label_columns = {"output_name": lit(table), "stage": lit(_STAGE_OF_OUTPUT[table])}
    if row_count is None:
        count_df = warehouse.read(table).select(count("*").alias("row_count"))
    else:
        count_df = single_row(warehouse.spark, row_count=row_count)
    return count_df.withColumns(label_columns).select(
        *label_columns, col("row_count").cast("bigint")
    )


def _resume_progress(warehouse: Warehouse, run_date: date) -> int:
    """Return the number of stages finished for ``run_date``, resetting any checkpoint from a different date."""
    if not warehouse.has(_PROGRESS_TABLE):
        return 0
    progress = warehouse.read(_PROGRESS_TABLE).first()
    if progress.run_date == run_date:
        return progress.finished_stages
    _save_progress(warehouse, run_date, 0)
    return 0


def _save_progress(warehouse: Warehouse, run_date: date, finished_stages: int) -> None:
    warehouse.write(
        _PROGRESS_TABLE,
        single_row(warehouse.spark, run_date=run_date, finished_stages=finished_stages),
    )
