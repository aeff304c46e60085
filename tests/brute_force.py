"""Pure-Python reference implementation of the load rules, for jobs that SQL cannot express."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from dayvane.schema import INTEGER_FIELDS, MEASURES


def try_decompress(content: bytes) -> bytes | None:
    """Decompress all members of a gzip archive, or return None if it is corrupt or truncated."""
    decompressor = zlib.decompressobj(31)
    try:
        data = decompressor.decompress(content)
    except zlib.error:
        return None
    rest = try_decompress(decompressor.unused_data) if decompressor.unused_data else b""
    return data + rest if decompressor.eof and rest is not None else None


def decode_lines(content: bytes) -> list[str]:
    text = (try_decompress(content) or b"").decode(errors="replace")
    return text.removesuffix("\n").split("\n") if text else []


def file_year(archive: dict) -> int | None:
    """Return the year in the archive's object key, or None if the key has an unexpected format."""
    match = re.fullmatch(
        r"hourly/data/([0-9]{4})/[A-Za-z0-9-]+-\1\.gz", archive["object_key"]
    )
    return int(match[1]) if match else None


def date_of(report: dict) -> date | None:
    try:
        return date(report["year"], report["month"], report["day"])
    except (TypeError, ValueError):
        return None


def checked(station: str, line: str) -> dict:
    """Validate a line and return its fault, plus its fields and date if it can be parsed."""
    station_id, *fields = re.sub(r"[ \t\n\v\f\r]+", " ", f"{station} {line}").split(" ")
    if len(fields) != 12:
        return {"fault": "fields"}
    if not all(
        re.fullmatch("[+-]?[0-9]+", f) and -(2**31) <= int(f) < 2**31 for f in fields
    ):
        return {"fault": "integer"}
    report = {
        name: None if f == "-9999" else int(f)
        for name, f in zip(INTEGER_FIELDS, fields)
    }
    day = date_of(report)
    fault = "station" if not 12 <= len(station_id) <= 14 else None if day else "date"
    return report | {"station_id": station_id, "date": day, "fault": fault}


def check_archive_lines(archives: Iterable[dict]) -> list[dict]:
    return [
        checked(archive["object_key"][17:-8], line) | {"file_year": file_year(archive)}
        for archive in archives
        for line in decode_lines(archive["content"])
    ]


def get_valid_lines(archives: Iterable[dict], max_id_length: int = 14) -> list[dict]:
    rows = check_archive_lines(archives)
    return [
        row
        for row in rows
        if not row["fault"] and len(row["station_id"]) <= max_id_length
    ]


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def index_by_key(rows: Iterable[dict], **extra_fields) -> dict[tuple, dict]:
    return {(row["station_id"], row["date"]): row | extra_fields for row in rows}


def summary(reports: Iterable[dict], **extra_fields) -> dict[tuple, dict]:
    """Aggregate reports into daily rows, keyed by station and date."""
    daily_rows = []
    for (station_id, day), rows in group_rows(reports, "station_id", "date").items():
        n_records = sum(row["hour"] is not None for row in rows)
        if n_records >= 4:
            daily_rows.append(
                {"station_id": station_id, "date": day, "n_records": n_records}
            )
            for name in MEASURES:
                daily_rows[-1] |= _figures(
                    name, [row[name] for row in rows if row[name] is not None]
                )
    return index_by_key(daily_rows, **extra_fields)


def _figures(measure: str, values: list[int]) -> dict:
    def mean(precision: str) -> Decimal:
        return (Decimal(sum(values)) / len(values)).quantize(
            Decimal(precision), ROUND_HALF_UP
        )

    if measure == "sky_condition":
        return {measure: int(mean("1")) if values else None}
    if measure == "wind_direction":
        return {measure: mean("0.00001") if values else None}
    stats = (mean("0.00001"), min(values), max(values)) if values else (None,) * 3
    return dict(zip((f"{measure}_avg", f"{measure}_min", f"{measure}_max"), stats))
