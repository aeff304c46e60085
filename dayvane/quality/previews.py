"""Read-only dry runs that show how loading the staged reports would affect the daily table.

Reports are aggregated to station-days before joining the table, so every join is one-to-one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from dayvane.functions.dates import has_invalid_date, date_or_null
from dayvane.functions.measures import has_valid_id_length
from dayvane.operators.summary import filter_valid_dates, summarize
from dayvane.schema import DAILY_KEY, DAILY_VALUES, MIN_RECORDS


def sparse_days(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """Return days with too few reports to load, flagging those that would keep an existing row."""
    return (
        _count_daily_reports(reports)
        .filter(f"n_records < {MIN_RECORDS}")
        .join(_get_stored_keys(weather), DAILY_KEY, "left")
        .fillna({"in_table": False})
    )


def find_key_conflicts(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """The loadable days that are already stored, and would make a plain insert fail."""
    loadable_days = _count_daily_reports(reports).filter(f"n_records >= {MIN_RECORDS}")
    return weather.selectExpr(*DAILY_KEY, "n_records AS stored_records").join(
        loadable_days.selectExpr(*DAILY_KEY, "n_records AS new_records"), DAILY_KEY
    )


def count_constraint_violations(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the constraint violations a plain insert would cause, per station and rule.

    'impossible_date' counts reports. The other rules count days with enough reports, treating
    all of a station's reports with an incomplete date as a single day.
    """
    daily_counts = reports.groupBy(
        "station_id",
        date_or_null().alias("date"),
        has_invalid_date().alias("impossible"),
    ).agg(count("*").alias("n_rows"), count("hour").alias("n_records"))
    is_candidate = expr(f"NOT impossible AND n_records >= {MIN_RECORDS}")
    counts = (
        daily_counts.join(_get_stored_keys(weather), DAILY_KEY, "left")
        .groupBy("station_id")
        .agg(
            expr("sum(if(impossible, n_rows, 0)) AS impossible_date"),
            count_if(is_candidate & isnull("date")).alias("null_date"),
            count_if(is_candidate & ~has_valid_id_length()).alias("station_length"),
            count_if(is_candidate & col("in_table")).alias("duplicate_key"),
        )
    )
    return counts.unpivot("station_id", None, "rule", "n_violations").filter(
        "n_violations > 0"
    )


def preview_upsert_changes(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each day's upsert action and how many values it would change or set to null."""
    n_changed_expr = " + ".join(
        f"int(NOT new.{name} <=> old.{name})" for name in DAILY_VALUES
    )
    n_erased_expr = " + ".join(
        f"int(new.{name} IS NULL AND old.{name} IS NOT NULL)" for name in DAILY_VALUES
    )
    changes = (
        summarize(reports.filter(has_valid_id_length()))
        .alias("new")
        .join(weather.withColumn("in_table", lit(True)).alias("old"), DAILY_KEY, "left")
        .selectExpr(
            *DAILY_KEY,
            f"if(in_table, {n_changed_expr}, NULL) AS n_changed",
            f"if(in_table, {n_erased_expr}, NULL) AS n_erased",
        )
    )
    n_changed = col("n_changed")
    action = (
        when(n_changed == 0, "unchanged")
        .when(n_changed > 0, "update")
        .otherwise("insert")
    )
    return changes.select(*DAILY_KEY, action.alias("action"), "n_changed", "n_erased")


def _count_daily_reports(reports: DataFrame) -> DataFrame:
    return (
        filter_valid_dates(reports)
        .groupBy(*DAILY_KEY)
        .agg(count("hour").cast("int").alias("n_records"), count("*").alias("n_rows"))
    )


def _get_stored_keys(weather: DataFrame) -> DataFrame:
    return weather.selectExpr(*DAILY_KEY, "true AS in_table")
