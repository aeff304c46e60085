"""Test datasets made up mostly of edge cases. All data, including the corruption, is synthetic."""

import gzip
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from dayvane.schema import (
    DAILY_COLUMNS,
    DAILY_VALUES,
    DECIMAL,
    MEASURES,
    PLAUSIBLE_RANGES,
)
from dayvane.sources import datasets
from tests.support import OTHER_STATION as OTHER
from tests.support import (
    STATION,
    make_archive,
    make_snapshot_rows,
    make_day_lines,
    make_line,
    compress_lines,
    report,
    write_rows,
)

CUTOFF = datetime(2024, 1, 14, 0, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)
INT_MAX = 2**31 - 1

STATIONS = [
    STATION,
    OTHER,
    "618033-20248",
    "12345-67890",
    "A123456-67890",
    "AB123456-67890",
]
INVALID_STATIONS = ["ABC123456-67890", "-9999"]

EDGE_CASE_FIELDS = [
    *(
        "+7",
        "-0",
        "-09999",
        "+9999",
        "00000000000000000012",
        "2147483647",
        "-2147483648",
    ),
    *(
        "2147483648",
        "-2147483649",
        "9" * 30,
        "1.5",
        "1.",
        "1e3",
        "0x1F",
        "1_0",
        "7L",
        "+",
        "-",
    ),
    *("--1", "1-2", "٣", "７", "7 ", "\x017", "7\x7f", "7\x1c", "7\x00", "7\x85"),
]
EDGE_CASE_DATES = [
    *(
        (2024, 2, 29),
        (2000, 2, 29),
        (1, 1, 1),
        (9999, 12, 31),
        (1582, 10, 10),
        (2023, 12, 31),
    ),
    *(
        (2023, 2, 29),
        (1900, 2, 29),
        (2024, 4, 31),
        (2024, 13, 1),
        (2024, 0, 1),
        (2024, 1, 0),
    ),
    *((0, 1, 1), (10000, 1, 1), (-1, 1, 1), (INT_MAX, 1, 1), (2024, INT_MAX, -INT_MAX)),
]


def make_edge_case_lines() -> list[str]:
    valid = make_line(air_temperature=5)
    return [
        *(
            "",
            " ",
            "yr mo dy hr t d p dir spd sky p1 p6",
            valid[:30],
            valid + valid,
            valid + " 1",
        ),
        *(
            valid + " ",
            valid + "\r",
            "  " + valid,
            "\t\v\f" + valid.replace(" ", "\t\r"),
        ),
        *(valid.replace(" ", " "), valid + " ", "﻿" + valid),
        *(make_line(wind_speed=field) for field in EDGE_CASE_FIELDS),
        *(make_line(six_hour_precipitation=field) for field in EDGE_CASE_FIELDS),
        *(make_line(hour=hour, dew_point=3) for hour in (-9999, 24, 99, -1)),
        *(
            f"{y} {m} {d} {h} 1 2 3 4 5 6 7 8"
            for y, m, d in EDGE_CASE_DATES
            for h in (1, 2, 3, 4)
        ),
        *make_day_lines(day=-9999),
    ]


def _make_object_listing(rng: random.Random) -> list[dict]:
    names = {
        "".join(rng.choices("00019aZz--", k=rng.randint(1, 6))) for _ in range(1200)
    }
    names |= {*STATIONS, *INVALID_STATIONS, "9" * 40, "1" + "0" * 40, "7-2024-2024"}
    keys = [f"hourly/data/2024/{name}-2024.gz" for name in sorted(names)]
    keys += [
        f"hourly/data/{y:04d}/{s}-{y:04d}.gz"
        for y in (7, 1998, 1999, 2023)
        for s in STATIONS
    ]
    keys += [
        f"hourly/data/{suffix}"
        for suffix in (
            *(
                "",
                "2024",
                "2024/",
                "20245/a-2024.gz",
                "2019_old/a-2019.gz",
                "2024/a-2023.gz",
            ),
            *(
                "2024/x/a-2024.gz",
                "2024/-2024.gz",
                "2024/a b-2024.gz",
                "2024/é-2024.gz",
            ),
            *(
                "2024/a-2024.GZ",
                "2024/a-2024.gz\n",
                "2024/a-2024xgz",
                "+999/a",
                "٢024/a",
            ),
        )
    ]
    keys += ["", "Hourly/data/2024/a-2024.gz", "x/hourly/data/2024/a-2024.gz"]
    new_year = datetime(2024, 1, 1, tzinfo=UTC)
    times = [
        CUTOFF - TICK,
        CUTOFF,
        CUTOFF + TICK,
        new_year,
        new_year - TICK,
        CUTOFF + timedelta(2),
    ]
    return [
        {
            "object_key": key,
            "last_modified": times[n % 6],
            "size_bytes": rng.choice([0, 9, 2**40]),
        }
        for n, key in enumerate(keys)
    ]


def _make_archives(rng: random.Random) -> list[dict]:
    def make_days(year: int, *dates: tuple[int, int]) -> list[str]:
        temperature = rng.randint(-99, 99)
        return [
            line
            for month_day in dates
            for line in make_day_lines(year, *month_day, 5, air_temperature=temperature)
        ]

    valid = compress_lines(make_days(2024, (1, 9)))
    payloads = [
        *(
            b"",
            b"\x1f",
            b"\x1f\x8b",
            b"plain text\n",
            valid[:-1],
            valid[:20],
            valid + b"\0",
        ),
        *(
            valid + valid,
            valid + valid[:-3],
            valid[:-8] + bytes(4) + valid[-4:],
            valid[:-4] + bytes(4),
        ),
        *map(
            gzip.compress,
            (b"", b"\n", b"\n\n", b"\xff\xe2\x82\n\xf0\x9f", make_line().encode()),
        ),
        gzip.compress(b"") + valid + gzip.compress(b""),
        gzip.compress(b"caf\xc3") + gzip.compress(b"\xa9\r\nend"),
    ]
    return [
        *(
            make_archive(p, y, f"500000-{n:05d}")
            for n, p in enumerate(payloads)
            for y in (2010, 2024)
        ),
        *(
            make_archive(make_edge_case_lines(), y, s)
            for s in STATIONS + INVALID_STATIONS
            for y in (2011, 2024)
        ),
        make_archive(make_days(2024, (1, 2)), 2024, "600000-00001", CUTOFF),
        make_archive(
            make_days(2024, (1, 2)) + make_days(2005, (1, 1)),
            2024,
            "600000-00002",
            CUTOFF + TICK,
        ),
        make_archive(make_days(2005, (1, 1), (1, 2)), 2005, "600000-00002"),
        make_archive(make_days(1998, (1, 1)), 1998),
        make_archive(make_days(2001, (6, 1), (12, 31)) + make_days(2002, (1, 1)), 2001),
        make_archive(make_days(2002, (1, 1), (1, 2)), 2002),
        make_archive(make_days(2002, (1, 2)) + make_days(2003, (1, 1)), 2003),
        make_archive(make_days(2004, (2, 30)), 2004),
        make_archive(make_days(2006, (1, 1)), 2006, "12345-67890"),
        make_archive(make_day_lines(2007, n_hours=3), 2007, "12345-67890"),
        make_archive(
            make_days(2007, (1, 1)) + make_day_lines(2007, -9999, n_hours=3), 2007
        ),
        make_archive(
            make_day_lines(2008, -9999, n_hours=2)
            + make_day_lines(2008, 1, -9999, n_hours=2),
            2008,
        ),
        make_archive([make_line(2009)], 2009, "A123456-67890"),
        make_archive([make_line(2012, 2, 30)], 2012, "12345-67890"),
        make_archive([], 2013),
        make_archive(valid[:-2], 2014),
        make_archive(make_days(2023, (12, 25), (12, 26), (12, 27)), 2023),
        *(
            make_archive(valid) | {"object_key": key}
            for key in (
                "a.gz",
                "a.GZ",
                "hourly/data/2024/x/a-2024.gz",
                "hourly/data/2024/../a.gz",
            )
        ),
    ]


def _make_raw_lines(rng: random.Random) -> list[dict]:
    names = [f"{station}-2024.gz" for station in STATIONS + INVALID_STATIONS]
    names += [f"{STATION}-2023.gz", f"{STATION}-2024", STATION, f"{STATION}-2024.gz\n"]
    names += [f"{STATION} -2024.gz", f" {STATION}-2024.gz", f"{STATION} 2024"]
    names += ["\U0001f327" * 12, ""]
    pool = make_edge_case_lines() + [make_line(day=5)[5:]] * 4
    pool += [
        make_line(day=d, hour=h, air_temperature=d * h)
        for d in range(1, 9)
        for h in range(8)
    ]
    rows = []
    for name in names:
        for day in sorted(rng.sample(range(2, 12), 5)):
            rows += make_snapshot_rows(
                rng.choices(pool, k=200), date(2024, 1, day), name
            )
    rows += make_snapshot_rows(
        ["only a faulty line"], date(2024, 1, 15), f"{OTHER}-2024.gz"
    )
    rng.shuffle(rows)
    return rows


def _make_combined_lines(rng: random.Random) -> list[dict]:
    def to_combined_line(line: str, station: str = STATION) -> str:
        return " ".join([station, *(field for field in line.split(" ") if field)])

    valid = to_combined_line(make_line(air_temperature=12))
    edge_cases = [to_combined_line(line) for line in make_edge_case_lines()]
    edge_cases += [
        to_combined_line(make_line(), station)
        for station in [*STATIONS, *INVALID_STATIONS, "", "a\tb"]
    ]
    edge_cases += [
        "",
        valid + " ",
        " " + valid,
        valid + "\n",
        valid.replace(" ", "  ", 1),
    ]
    edge_cases += [f"{OTHER} {valid}"]
    files = {
        f"raw/2024/2024-01-15_{n:03d}.txt": [valid, line, valid]
        for n, line in enumerate(edge_cases)
    }
    for path in (
        *("raw/2024/2024-01-14_00.txt", "raw/2023/2024-01-15_00.txt", "raw/0007/.txt"),
        *(
            "raw/2024/2024-01-15.txt.tmp",
            "raw/2024/x/2024-01-15.txt",
            "raw/2024/2024-01-15.TXT",
        ),
        *(
            "raw/2024/2024-01-15.txt\n",
            "raw/20245/2024-01-15.txt",
            "Raw/2024/2024-01-15.txt",
        ),
    ):
        files[path] = [valid] * rng.randint(1, 3)

    # 2011 fails on a key conflict with 2010, so 2012 can load a 2011 day. 2013 has an invalid file.
    years_by_folder = {
        1998: [1998],
        2010: [2010],
        2011: [2010, 2011],
        2012: [2011, 2012],
        2013: [2013],
    }
    for folder, years in years_by_folder.items():
        for name, hours in {"early": (0, 1), "late": (1, 2)}.items():
            files[f"raw/{folder}/{name}.txt"] = [
                to_combined_line(
                    make_line(year, 2, day, hour, air_temperature=folder % 100 + hour),
                    station,
                )
                for year in years
                for station, day in [(STATION, 28), (STATION, 30), ("short", 28)]
                for hour in hours
            ]
    files["raw/2013/refused.txt"] = [*files["raw/2013/late.txt"], valid + " "]
    return [
        {"file_path": path, "value": line}
        for path, lines in files.items()
        for line in lines
    ]


def _make_observations(rng: random.Random) -> list[dict]:
    def sample_measure(name: str) -> int | None:
        low, high = PLAUSIBLE_RANGES[name]
        edge_cases = [
            None,
            None,
            low,
            low - 1,
            high,
            high + 1,
            0,
            -1,
            -2,
            INT_MAX,
            -INT_MAX - 1,
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.3
            else rng.randint(low, min(high, low + 360))
        )

    def make_observation(station: str, timestamp: datetime, **overrides) -> dict:
        values = {name: sample_measure(name) for name in MEASURES} | overrides
        return report(
            timestamp.hour,
            timestamp.day,
            timestamp.month,
            timestamp.year,
            station,
            **values,
        )

    rows = []
    start_times = [datetime(2023, 10, 1), datetime(1969, 11, 1), datetime(1582, 9, 1)]
    for n, station in enumerate(STATIONS + INVALID_STATIONS + ["", f"{STATION} "]):
        timestamp, temperature = start_times[n % 3], 0
        for _ in range(700):
            timestamp += timedelta(
                hours=rng.choice([0, *[1] * 12, 2, 3, 3, 4, 6, 6, 7, 24, 25, 90])
            )
            if rng.random() < 0.15:
                temperature = rng.choice(
                    [0, 80, 81, -81, 200, 601, sample_measure("air_temperature")]
                )
            rows += [
                make_observation(station, timestamp, air_temperature=temperature)
            ] * rng.choice([1, 1, 1, 2])
    for year, month, day in [
        *EDGE_CASE_DATES,
        (None, 1, 1),
        (2024, None, 1),
        (2024, 2, None),
    ]:
        for station in (STATION, "-9999"):
            for hour in (1, 2, 23, 24, None):
                time_fields = {"year": year, "month": month, "day": day, "hour": hour}
                rows.append(make_observation(station, start_times[0]) | time_fields)
    rows += [report(hour, station_id="700000-00000") for hour in (1, 1, 1, 1, None)]
    rng.shuffle(rows)
    return rows


def _make_weather(rng: random.Random) -> list[dict]:
    def sample_value(name: str) -> Decimal | int | None:
        if DAILY_COLUMNS[name] != DECIMAL:
            return rng.choice([None, 4, 23, 24, 24, INT_MAX])
        typical_value = Decimal(rng.randint(-3_000_000, 1_000_000)).scaleb(-5)
        return rng.choice(
            [*[typical_value] * 20, None, None, 0, -1, 600, -900, 601, -50, 9999]
        )

    def make_series(station: str, start: date, n_days: int) -> list[dict]:
        dates = [start + timedelta(n) for n in range(n_days) if rng.random() < 0.9]
        return [
            {
                "station_id": station,
                "date": day,
                **{name: sample_value(name) for name in DAILY_VALUES},
            }
            for day in dates
        ]

    rows = []
    for station in STATIONS + ["ABC123456-67890"]:
        rows += make_series(station, date(2022, 11, 1), 440) + make_series(
            station, date(2020, 5, 20), 60
        )
    rows += make_series("\U0001f327" * 12, date(1969, 12, 1), 70) + make_series(
        OTHER, date(987, 1, 1), 25
    )
    rows += make_series("￮" * 12, date(1969, 12, 1), 70) + make_series(
        OTHER, date(2030, 1, 1), 3
    )
    constant_series = make_series("800000-00000", date(2021, 1, 1), 59)
    rows += [row | {"air_temperature_avg": Decimal("0.1")} for row in constant_series]
    for n, source_rows in enumerate([rows[:40], rows[20:60], rows[:4], rows[20:60]]):
        rows += [row | {"station_id": f"900000-0000{n}"} for row in source_rows]
    return rows


_BUILDERS = [
    (datasets.OBJECT_LISTING, _make_object_listing),
    (datasets.ARCHIVES, _make_archives),
    (datasets.RAW_LINES, _make_raw_lines),
    (datasets.COMBINED_LINES, _make_combined_lines),
    (datasets.OBSERVATIONS, _make_observations),
    (datasets.WEATHER, _make_weather),
    (datasets.LEGACY_WEATHER, _make_weather),
]


def write(folder: Path, seed: int = 1) -> str:
    for dataset, build in _BUILDERS:
        write_rows(dataset.path(folder), dataset, build(random.Random(seed)))
    return str(folder)


def write_empty_datasets(folder: Path) -> str:
    for dataset, _ in _BUILDERS:
        write_rows(dataset.path(folder), dataset, [])
    return str(folder)
