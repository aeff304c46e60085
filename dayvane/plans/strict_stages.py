"""Strict loads of staged reports with no quarantine: a validation error aborts its whole stage."""

from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, when

from dayvane.functions.dates import has_invalid_date, date_or_null
from dayvane.functions.measures import has_valid_id_length
from dayvane.operators.summary import finalize_daily_rows, compute_daily_aggregates
from dayvane.plans.staging import build_lineage_columns
from dayvane.schema import DAILY_KEY, HISTORICAL_ID_LENGTH, MAX_ID_LENGTH, MIN_RECORDS
from dayvane.sources.scratch import temporary_copy
from dayvane.tables.daily import DailyTable

Mode = Literal["append", "upsert"]

_MAX_ID_LENGTHS = {"append": HISTORICAL_ID_LENGTH, "upsert": MAX_ID_LENGTH}


def load_stages_strictly(reports: DataFrame, mode: Mode, target: str) -> DataFrame:
    """Load each ``year`` of reports as a separate stage and return one status row per stage.

    ``bad_date``    a report has an invalid calendar date
    ``constraint``  a day with at least four reports has a null date or an invalid id length
    ``conflict``    in 'append' mode, a day with at least four reports is already in the table
    ``loaded``      all checks passed; only stages with this status are written

    The reports are scanned once into a temporary copy of their daily aggregates.
    """
    spark = reports.sparkSession
    table = DailyTable(spark, target).create()
    keyed_reports = reports.selectExpr("*", "nvl(string(year), 'unknown') AS stage")
    keyed_reports = keyed_reports.withColumn("date", date_or_null())
    flagged = compute_daily_aggregates(
        keyed_reports, ["stage"], bool_or(has_invalid_date()).alias("bad_date")
    )
    with temporary_copy(flagged, "stage") as aggregates:
        existing = table.read(years=table.store.partitions_of(aggregates))
        outcomes = _compute_stage_outcomes(aggregates, existing, mode).toArrow()
        loaded_stages = [
            row["stage"] for row in outcomes.to_pylist() if row["status"] == "loaded"
        ]
        daily_rows = finalize_daily_rows(
            aggregates.filter(col("stage").isin(loaded_stages))
        )
        if mode == "append":
            table.insert(daily_rows.withColumns(build_lineage_columns("historical")))
        else:
            table.merge(daily_rows.withColumns(build_lineage_columns("daily")))
    return spark.createDataFrame(
        outcomes.add_column(0, "mode", pa.repeat(mode, len(outcomes)))
    )


def _compute_stage_outcomes(
    aggregates: DataFrame, existing: DataFrame, mode: Mode
) -> DataFrame:
    has_min_records = col("n_records") >= MIN_RECORDS
    has_invalid_key = col("date").isNull() | ~has_valid_id_length(
        max_length=_MAX_ID_LENGTHS[mode]
    )
    n_existing = count_if(has_min_records & col("is_stored"))
    status = (
        when(bool_or("bad_date"), "bad_date")
        .when(bool_or(has_min_records & has_invalid_key), "constraint")
        .when((n_existing > 0) & (mode == "append"), "conflict")
        .otherwise("loaded")
    )
    counts = {
        "n_inserted": count_if(has_min_records) - n_existing,
        "n_replaced": n_existing,
    }
    count_aggs = (
        when(status == "loaded", n).otherwise(0).alias(name)
        for name, n in counts.items()
    )
    joined = aggregates.join(
        existing.selectExpr(*DAILY_KEY, "true AS is_stored"), DAILY_KEY, "left"
    )
    return joined.groupBy("stage").agg(status.alias("status"), *count_aggs)
