"""Incremental aggregation of vote totals from ratings exports."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lag, lit

from reelmart.operators.combine import union_all
from reelmart.plans.votes import (
    TOTALS_SCHEMA,
    TOTALS_VIEW,
    compute_vote_summary,
    compute_vote_totals,
)
from reelmart.sources.exports import Exports
from reelmart.storage.keyed_table import KeyedTable
from reelmart.storage.load_log import LoadLog
from reelmart.storage.warehouse import Output, Warehouse

# Exports are keyed by ISO date. This sentinel for undated rows sorts after every date.
_UNDATED = "undated"


def totals_table(warehouse: Warehouse, name: str = "VoteTotals") -> KeyedTable:
    """Return the vote totals table. It stores counts and sums, not averages, to avoid cumulative rounding error."""
    return KeyedTable(warehouse, name, TOTALS_SCHEMA, ["movie_id"], view=TOTALS_VIEW)


def _export_key() -> Column:
    return coalesce(col("export_date").cast("string"), lit(_UNDATED))


def count_rows_by_export(ratings: DataFrame) -> dict[str, int]:
    """Count the rows in each export. Scans only ``export_date`` and collects just one row per date."""
    return dict(
        ratings.groupBy("export_date").count().select(_export_key(), "count").collect()
    )


def get_pending_exports(
    row_counts: dict[str, int], loaded: dict[str, int], cutoff: date | None
) -> dict[str, int]:
    """Return the unloaded exports dated before the optional cut-off. Raise if a loaded export has gained rows."""
    if grown := sorted(
        export
        for export, loaded_count in loaded.items()
        if row_counts.get(export, 0) > loaded_count
    ):
        raise ValueError(
            f"the exports {grown} have grown since they were loaded; give new rows a new export_date"
        )
    eligible = (
        export for export in row_counts if cutoff is None or export < cutoff.isoformat()
    )
    return {export: row_counts[export] for export in eligible if export not in loaded}


def merge_vote_totals(
    table: KeyedTable, load_number: int, ratings: DataFrame, exports: Collection[str]
) -> None:
    """Add the ratings from the given exports to the totals stored before this load."""
    dates = sorted(export for export in exports if export != _UNDATED)
    # The date range predicate can be pushed down to the scan, unlike the filter on export keys.
    in_range = col("export_date").between(dates[0], dates[-1]) if dates else lit(False)
    batch = ratings.filter(
        in_range | (isnull("export_date") & lit(_UNDATED in exports))
    )
    table.add(
        load_number,
        compute_vote_totals(
            batch.filter(_export_key().isin(*exports) & isnotnull("movie_id"))
        ),
    )


def incremental_votes(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    cutoffs: Sequence[date] = (date(2021, 1, 1), date(2021, 7, 1)),
) -> DataFrame:
    """Merge new ratings exports into ``VoteTotals``, in one load per cut-off and one for the remainder.

    ``VoteLoads`` tracks loaded exports, so later runs process only new ones, even if the cut-offs change or old
    exports are removed. Undated rows are treated as a single export in the final load. Returns the totals after
    each of the latest ``len(cutoffs) + 1`` loads.
    """
    ratings = Exports(spark, data_dir)["ratings"]
    warehouse = Warehouse.at(spark, output)
    table = totals_table(warehouse)
    log = LoadLog(warehouse, "VoteLoads")
    row_counts = count_rows_by_export(ratings)
    last_load = max(table.batches(), default=0)
    for planned_load, cutoff in enumerate([*sorted(cutoffs), None], 1):
        loaded = log.read(last_load)
        pending = get_pending_exports(row_counts, loaded, cutoff)
        if pending or planned_load > last_load:
            last_load += 1
            # The log entry takes effect only once the matching batch is committed to the table.
            log.write(last_load, loaded | pending)
            merge_vote_totals(table, last_load, ratings, pending)

    first_load = last_load - len(cutoffs)
    snapshots = union_all(
        compute_vote_summary(table.read(before=load_number + 1)).withColumn(
            "load_number", lit(load_number)
        )
        for load_number in range(first_load - 1, last_load + 1)
    )
    previous_count = lag("vote_count", default=0).over(
        Window.partitionBy("movie_id").orderBy("load_number")
    )
    added = (col("vote_count") - previous_count).alias("added")
    snapshots = snapshots.select(
        "load_number", "movie_id", added, "vote_count", "vote_average"
    )
    return snapshots.filter(col("load_number") >= first_load)
