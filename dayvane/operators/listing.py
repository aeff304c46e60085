"""Plan loads from an object listing of ``object_key``, ``last_modified`` and ``size_bytes``."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from dayvane import periods
from dayvane.functions import keys
from dayvane.functions.keys import DATA_PREFIX
from dayvane.functions.measures import has_valid_id_length
from dayvane.operators.numbering import number_rows
from dayvane.schema import HISTORICAL_ID_LENGTH

FILES_PER_GROUP = 500


def inventory(listing: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """List all objects under the prefix, parsing the year and station from regular keys."""
    file_name = keys.key_file_name()
    is_regular = keys.is_regular_key(prefix)
    return listing.filter(col("object_key").startswith(prefix)).select(
        "object_key",
        file_name.alias("file_name"),
        is_regular.alias("regular"),
        when(is_regular, keys.key_year(prefix)).alias("year"),
        when(is_regular, keys.file_station(file_name)).alias("station_id"),
        "last_modified",
        "size_bytes",
    )


def regular_objects(listing: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Filter to objects with regular keys and add ``year`` and ``file_name`` columns."""
    return listing.filter(keys.is_regular_key(prefix)).withColumns(
        {"year": keys.key_year(prefix), "file_name": keys.key_file_name()}
    )


def filter_by_year_folders(
    listing: DataFrame, years: Collection[int], prefix: str = DATA_PREFIX
) -> DataFrame:
    """Return the objects in the given years' folders, as the download list for a backfill."""
    folders = sorted(f"{prefix}{year:04d}/" for year in years)
    if not folders:
        return listing.filter("false")
    # The range predicate is redundant, but unlike the substring it enables row group pruning.
    key = col("object_key")
    in_range = (key >= folders[0]) & (key < folders[-1][:-1] + "0")
    return listing.filter(in_range & key.substr(1, len(folders[0])).isin(folders))


def recently_changed(
    listing: DataFrame, run_time: datetime, prefix: str = DATA_PREFIX
) -> DataFrame:
    """Return the daily download list: open-year objects modified since 24 hours before the run."""
    return listing.filter(
        col("object_key").startswith(f"{prefix}{periods.get_open_year(run_time):04d}/")
        & (col("last_modified") > periods.get_change_cutoff(run_time))
    )


def year_counts(
    listing: DataFrame, run_time: datetime, prefix: str = DATA_PREFIX
) -> DataFrame:
    """Count objects, bytes and recent changes per year folder, up to and including the open year.

    ``n_siblings`` counts the extra objects that would match if the prefix had no trailing slash,
    such as the contents of ``2019_old/``.
    """
    key = col("object_key")
    in_year_folder = key.substr(len(prefix) + 5, 1) == "/"
    is_changed = col("last_modified") > periods.get_change_cutoff(run_time)
    years_df = listing.sparkSession.range(
        periods.FIRST_YEAR, periods.get_open_year(run_time) + 1, numPartitions=1
    ).selectExpr("int(id) AS year", "string(id) AS folder")
    counts_df = (
        listing.filter(key.startswith(prefix))
        .groupBy(key.substr(len(prefix) + 1, 4).alias("folder"))
        .agg(
            count_if(in_year_folder).alias("n_objects"),
            F.sum(when(in_year_folder, col("size_bytes"))).alias("total_bytes"),
            count_if(in_year_folder & is_changed).alias("n_changed"),
            count_if(~in_year_folder).alias("n_siblings"),
        )
    )
    return years_df.join(counts_df, "folder", "left").drop("folder").fillna(0)


def station_keys(listing: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Return each regular object's station ID, its legacy-parsed ID, and which loads accept it."""
    ids_df = regular_objects(listing, prefix).select(
        "object_key",
        keys.file_station("file_name").alias("station_id"),
        keys.legacy_station("file_name").alias("legacy_id"),
    )
    return ids_df.withColumns(
        {
            "corrupted": expr("station_id != legacy_id"),
            "daily_ok": has_valid_id_length(),
            "historical_ok": has_valid_id_length(max_length=HISTORICAL_ID_LENGTH),
        }
    )


def compaction_groups(
    listing: DataFrame, prefix: str = DATA_PREFIX, group_size: int = FILES_PER_GROUP
) -> DataFrame:
    """Number each year's regular files in natural sort order and assign compaction groups."""
    files_df = regular_objects(listing, prefix).select(
        "year",
        "file_name",
        keys.natural_sort_key(keys.file_stem("file_name")).alias("natural"),
    )
    return number_rows(
        files_df, "year", ["natural", "file_name"], "file_no"
    ).selectExpr(
        "year",
        "file_name",
        "file_no",
        f"int((file_no - 1) div {group_size}) AS group_no",
    )
