"""Repair jobs for earlier loads: fix corrupted station ids and replay quarantined lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    nvl,
    nvl2,
    regexp_extract,
    rtrim,
    struct,
    translate,
)

from dayvane.functions.keys import file_station
from dayvane.operators.copies import filter_latest_copies
from dayvane.operators.listing import station_keys
from dayvane.operators.lookup import Lookup
from dayvane.operators.parsing import validate_lines, parse_lines
from dayvane.operators.summary import (
    finalize_daily_rows,
    filter_valid_dates,
    compute_daily_aggregates,
)
from dayvane.plans.staging import LoadReport
from dayvane.sources.datasets import RAW_LINES
from dayvane.sources.scratch import temporary_copy
from dayvane.tables.daily import DailyTable, to_quarantine_rows

# The no-break space, Unicode minus sign and full-width digits, with their ASCII equivalents.
CONFUSABLE_CHARS = "\u00a0\u2212０１２３４５６７８９"
ASCII_REPLACEMENTS = " -0123456789"


@dataclass(frozen=True)
class ReplayResult:
    """Counts of recovered and still-quarantined lines, keyed by original fault."""

    recovered: dict[str, int]
    remaining: dict[str, int]


def repair_ids(listing: DataFrame, target: str) -> LoadReport:
    """Correct station ids that were corrupted by stripping the wrong year substring.

    An id is repaired only if exactly one listed station maps to it and it is not itself a listed
    id. On a station-day conflict, the existing row is kept, or else the row with the smallest old
    id; the others are quarantined. Repaired rows record their old id in ``moved_from``.
    """
    table = DailyTable(listing.sparkSession, target)
    ids = station_keys(listing).selectExpr(
        "station_id AS true_id", "legacy_id AS station_id"
    )
    id_map = (
        ids.distinct()
        .groupBy("station_id")
        .agg(expr("if(count(*) = 1, min(true_id), NULL)"))
    )
    unambiguous = id_map.toDF("station_id", "true_id").dropna()
    listed_ids = ids.selectExpr("true_id AS station_id").distinct()
    repairs = Lookup(
        unambiguous.join(listed_ids, "station_id", "left_anti"), ["station_id"]
    )

    def rank_rows(existing: DataFrame) -> DataFrame:
        window = Window.partitionBy(nvl("true_id", "station_id"), "date")
        row_number = F.row_number().over(
            window.orderBy(isnotnull("true_id"), "station_id")
        )
        return repairs.join_to(existing, "left").withColumn("place", row_number)

    def apply_repairs(existing: DataFrame) -> DataFrame:
        updates = {
            "moved_from": nvl2("true_id", "station_id", "moved_from"),
            "station_id": nvl("true_id", "station_id"),
        }
        return rank_rows(existing).filter("place = 1").withColumns(updates)

    run = f"repair-{table.version()}"
    years = table.store.partitions_of(repairs.join_to(table.read(), "left_semi"))
    duplicates = rank_rows(table.read(years=years)).filter("place > 1")
    rejected = to_quarantine_rows(duplicates.withColumn("fault", lit("displaced")))
    fault_counts = table.quarantine.record(run, rejected) if years else {}
    table.store.rewrite(years, apply_repairs)
    return LoadReport(run, fault_counts, table.version())


def replay_quarantine(
    spark: SparkSession, landing: str, target: str, run: str = "rebuild"
) -> ReplayResult:
    """Reprocess a run's lines quarantined only for confusable characters or trailing whitespace.

    Affected days are re-aggregated together with the valid lines from the latest file copies, and
    ``n_recovered`` stores their recovered line count. The quarantine is updated last, so a job
    that fails before then is safe to retry.
    """
    table = DailyTable(spark, target)
    normalized = rtrim(
        translate("value", CONFUSABLE_CHARS, ASCII_REPLACEMENTS), lit(" \t\n\v\f\r")
    )
    quarantined = table.quarantine.read(run).select(
        struct("*").alias("held"),
        col("source").alias("file_name"),
        normalized.alias("value"),
    )
    with temporary_copy(validate_lines(quarantined), "replay") as validated:
        is_recovered = expr("value IS NOT NULL AND fault IS NULL")
        recovered = validated.filter(is_recovered).selectExpr("*", "held.snapshot_date")
        stations = Lookup(
            recovered.selectExpr("station_id AS wanted").distinct(), ["wanted"]
        )
        lines = filter_latest_copies(RAW_LINES.read_path(spark, landing))
        station = regexp_extract(file_station("file_name"), r"\A\S*", 0)
        valid_lines = parse_lines(
            stations.join_to(lines.withColumn("wanted", station), "left_semi")
        )

        reports = filter_valid_dates(
            recovered.unionByName(valid_lines, allowMissingColumns=True)
        )
        extra_aggs = {
            "n_recovered": count("held"),
            "snapshot_date": F.max("snapshot_date"),
        }
        aggregates = compute_daily_aggregates(
            reports, (), *(agg.alias(name) for name, agg in extra_aggs.items())
        )
        daily_rows = finalize_daily_rows(
            aggregates.filter("n_recovered > 0"), list(extra_aggs)
        )
        table.merge(daily_rows.withColumn("loaded_by", lit("replay")))

        remaining = table.quarantine.record(
            run, validated.filter(~is_recovered).select("held.*")
        )
        return ReplayResult(
            dict(recovered.groupBy("held.fault").count().collect()), remaining
        )
