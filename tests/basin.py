"""Synthetic test data for a small river basin, including edge cases and deliberately corrupted rows.

The flood event covers 2021-03-14, when daylight saving time starts in New York, and the long record crosses
several 32-day span boundaries.
"""

import io
import math
import random
import sqlite3
import zipfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

FLOOD_START = datetime(2021, 3, 13, 6)
SPAN_BOUNDARY = datetime(2021, 1, 29)
CATALOG = "/catalogs/main.gpkg"
NAN = float("nan")

# Run ID -> (result directory, water system, discharge file, max match distance, study, event).
RUNS = {
    1: ("/runs/base", "本川", "q.csv", 200.0, "flood", "a_combo_11"),
    2: ("/tool/../runs//high/", "本川", "q.csv", None, "flood", "combo_x_combo_14b2"),
    3: ("/runs/./late", "本川", "../late/q.csv", 700.0, "flood", "combo_413"),
    4: ("/../runs/base", "本川", "/runs/base/q.csv", NAN, "flood", "COMBO_44"),
    5: ("/runs/base", "本川", "", 200.0, None, "no discharge"),
    6: ("/runs/base", "本川", "gone.csv", 200.0, "", "discharge file absent"),
    7: ("/runs/nowhere", "本川", None, 200.0, "flood", "level file absent"),
    8: ("/runs/lost", "本川", None, 200.0, "other", "catalog absent"),
    9: ("/runs/blank", "本川", None, 200.0, "other", "blank first line"),
    10: ("/runs/twins", "ほんかわ", None, 200.0, "other", "no stations"),
    11: ("/runs/twins", "本川", None, 200.0, "other", "ambiguous rivers"),
    12: ("/runs/base", "遠川", "q.csv", 200.0, "other", "no matches"),
    13: (
        "/runs/narrow",
        "本川",
        "/runs/base/q.csv",
        200.0,
        "flood",
        "section not in header",
    ),
    14: ("/runs/restart", "本川", "q.csv", 200.0, "flood", "discharge restarted"),
    15: ("/runs/base", "支川", "q.csv", 200.0, None, "level time malformed"),
    16: ("/runs/base", "小川", "q.csv", 200.0, None, "discharge time malformed"),
    17: ("/runs/empty", "本川", "q.csv", 200.0, "flood", "no time steps"),
    18: ("/runs/headless", "本川", None, 200.0, None, "no header"),
    19: ("/runs/long", "本川", "h.csv", 200.0, "years", "long"),
    20: ("/runs/sparse", "本川", None, 200.0, "years", "gaps of months"),
    21: ("/runs/degrees", "本川", None, 0.001, None, "catalog in degrees"),
}


def flood(ts: datetime) -> float:
    """Return the flood height at ``ts``, modeled as a sine wave with a 30-hour period."""
    return 2 + 2 * math.sin((ts - FLOOD_START) / timedelta(hours=30) * 2 * math.pi)


def steps(
    start: datetime, duration_hours: float, interval_minutes: float
) -> list[datetime]:
    """Return evenly spaced timestamps, including both endpoints."""
    return [
        start + timedelta(minutes=interval_minutes * step)
        for step in range(int(duration_hours * 60 / interval_minutes) + 1)
    ]


def _make_data_lines(
    timestamps: list[datetime],
    scale: float = 1,
    offset: float = 10,
    delay_minutes: int = 0,
) -> list[str]:
    """Build solver lines where sections 1-3 follow the flood, 4 is constant and 5 oscillates. Some cells are invalid."""
    rng, lines = random.Random(len(timestamps)), []
    for i, ts in enumerate(timestamps):
        wave = offset + scale * flood(ts - timedelta(minutes=delay_minutes))
        cells = [
            f"{value:.3f}"
            for value in (wave, wave + 0.25, wave * 1.01, 12, wave + 0.3 * (i % 2))
        ]
        cells = [
            rng.choice(["", "NaN", "********", "1d"]) if rng.random() < 0.06 else cell
            for cell in cells
        ]
        lines.append(
            f"{(ts - datetime(1970, 1, 1)).total_seconds():.3f}, " + ",".join(cells)
        )
    return lines


def _make_solver_files() -> dict[str, list[str | None]]:
    header = ["../../catalogs/main.gpkg \t", "TIME,001, 2 ,3,4,5,2,x"]
    flood_times = steps(FLOOD_START, 48, 10)
    level_lines = _make_data_lines(flood_times)
    discharge_lines = _make_data_lines(flood_times[6:], 30, 5)
    sparse_times = [
        SPAN_BOUNDARY + timedelta(days=days) for days in (-700, -100, -1, 0.5, 130)
    ]
    return {
        "base/h": [
            *header,
            *level_lines,
            "",
            "-5,1",
            "9000000001,1",
            "TIME,1",
            level_lines[-1].replace(".000,", ".500,")[:20],
        ],
        "base/q": ["elsewhere.gpkg", header[1], *reversed(discharge_lines)],
        "high/h": [
            CATALOG,
            header[1],
            *_make_data_lines(steps(FLOOD_START, 40, 7.505), 1.2, 10.3),
        ],
        "high/q": [*header, *_make_data_lines(flood_times, 36, 1)],
        "late/h": [*header, *_make_data_lines(flood_times, 0.9, 9.8, delay_minutes=60)],
        "late/q": [*header, *_make_data_lines(flood_times, 29, 6, delay_minutes=60)],
        "lost/h": ["../../catalogs/MAIN.gpkg", header[1], *level_lines[:9]],
        "blank/h": ["　 ", header[1], *level_lines[:9]],
        "twins/h": ["/catalogs/twins.gpkg", header[1], *level_lines[:9]],
        "narrow/h": [header[0], "TIME,1,2", *level_lines],
        "restart/h": [*header, *level_lines],
        "restart/q": [
            *header,
            *discharge_lines[:80],
            *header,
            *_make_data_lines(flood_times[40:], 20, 5),
        ],
        "empty/h": header,
        "empty/q": header,
        "headless/h": [header[0], None, *level_lines[:30]],
        "long/h": [
            *header,
            *_make_data_lines(steps(SPAN_BOUNDARY - timedelta(days=3), 50 * 24, 90)),
        ],
        "sparse/h": [*header, "16", *_make_data_lines(sparse_times)],
        "degrees/h": ["/catalogs/degrees.gpkg", header[1], *level_lines],
        "unused/h": [header[0]],
    }


def _make_sections() -> list[tuple]:
    main_sections = [
        ("本川", "A", 0.0, 1, 0.0, 0.0),
        ("本川", "A", 1.05, 2, 0.0, 1100.0),
        ("本川", "A", 1.15, 3, 0.0, 1100.0),
        ("本川", "A", None, 3, 0.0, 2200.0),
        ("本川", "A", 3.25, 4, 0.0, 3300.0),
        ("本川", "A", 3.3, None, 0.0, 3328.0),
        ("本川", "A", 9.0, 5, NAN, 1.0),
        ("第2支川", None, 0.0, 5, 150.0, 1100.0),
        ("第2支川", None, 0.8, 5, 900.0, 1100.0),
        ("孫川", "C", 0.0, 9, 900.0, 1300.0),
        ("環A", "D", 0.0, 10, 9000.0, 0.0),
        ("環B", "E", 0.0, 11, 9100.0, 0.0),
        ("環尾", "F", 0.0, 12, 9290.0, 0.0),
        ("無名", "G", NAN, 13, None, None),
        (None, "H", 0.0, 14, 1.0, 1.0),
        (None, "I", 0.0, 15, 1.0, 1.0),
    ]
    ambiguous_rivers = [
        ("本川", "A"),
        ("本川", None),
        ("第2支川", "b"),
        ("第2支川", "B"),
        ("孫川", "C"),
    ]
    rows = [(CATALOG, *row, "EPSG:6671") for row in main_sections]
    rows += [(CATALOG, "本川", "A", 0.1, 1, 0.0, 10.0, crs) for crs in ("EPSG:1", None)]
    rows += [
        ("/catalogs/twins.gpkg", *row, 0.0, 1, 0.0, 0.0, "EPSG:6671")
        for row in ambiguous_rivers
    ]
    rows += [
        ("/catalogs/degrees.gpkg", "本川", "A", 0.0, 1, 132.1667, 36.0, "EPSG:4326")
    ]
    return [(section_id, *row) for section_id, row in enumerate(rows, start=1)][::-1]


def _stations() -> list[tuple]:
    alerts = ("1.5", " 3.0 ", "-", "2.5", "9")
    no_alerts = (None,) * 5
    return [
        (
            "001",
            '河口, "仮設"\\ ',
            "本川",
            "本川",
            "36.0002",
            "132.16667",
            "10",
            " true ",
            *alerts,
        ),
        (
            "01",
            "中流(上/下)𠮷",
            "本川",
            "本川",
            "36.0099",
            "132.16667",
            "10.25",
            "FALSE",
            *alerts,
        ),
        (
            "1",
            None,
            "本川",
            "本川",
            "36.0105",
            "132.16667",
            "8.005",
            None,
            "1e0",
            "nan",
            "",
            "2.",
            ".5",
        ),
        (
            "chained",
            "",
            "本川",
            "本川",
            "36.0112",
            "132.16667",
            "1e999",
            "TRUE",
            *alerts,
        ),
        (
            "no-kp",
            "<無距>",
            "本川",
            "本川",
            "36.0198",
            "132.16667",
            "10",
            "1",
            *no_alerts,
        ),
        (
            "level-sim",
            "堰",
            "本川",
            "本川",
            "36.03",
            "132.16667",
            "-0.004",
            "True",
            "0",
            *no_alerts[1:],
        ),
        (
            "level-obs",
            "池",
            "第2支川",
            "本川",
            "36.0099",
            "132.1766",
            "10",
            "TRUE",
            *no_alerts,
        ),
        (
            "far",
            "遠い",
            "本川",
            "本川",
            "35.995",
            "132.16667",
            "10",
            "TRUE",
            *no_alerts,
        ),
        (
            "spelt",
            "綴り",
            "第２支川　",
            "本川",
            "36.0099",
            "132.1767",
            "10",
            "TRUE",
            *no_alerts,
        ),
        (
            "nameless",
            "川なし",
            None,
            "本川",
            "36.0",
            "132.1667",
            "10",
            "TRUE",
            *no_alerts,
        ),
        ("swapped", "逆", "湖", "本川", "132.1", "36.0", "10", "TRUE", *no_alerts),
        ("worded", "字", "本川", "本川", "36.0N", "132.1", "不明", "TRUE", *alerts),
        ("alone", "離", "本川", "遠川", "37", "133", "0", "TRUE", *no_alerts),
        (
            "bad-level",
            "乱",
            "本川",
            "支川",
            "36",
            "132.16667",
            "10",
            "TRUE",
            *no_alerts,
        ),
        ("left-out", "外", "湖", "支川", "36.5", "132.5", "10", "TRUE", *no_alerts),
        ("bad-flow", "濁", "本川", "小川", "36", "132.16667", None, "TRUE", *no_alerts),
        ("date-line-east", "東", None, None, "0", "180", None, "TRUE", *no_alerts),
        ("date-line-west", "西", None, None, "0", "-179.9995", None, None, *no_alerts),
    ]


def _make_revised_downloads(
    station_id: str, timestamps: list[datetime], scale: float = 1, offset: float = 0
) -> list[tuple]:
    """Build a provisional download from before 2021 and later ones that confirm, revise or retract some values."""
    rng, rows = random.Random(station_id), []
    for ts in timestamps:
        value = offset + scale * (flood(ts) + rng.gauss(0, 0.05))
        ts_text = f"{ts:%Y-%m-%d %H:%M}"
        provisional = (
            station_id,
            ts_text,
            f"{value:.2f}",
            rng.choice([None, "*"]),
            True,
            datetime(2020, 6, 1),
        )
        rows += [provisional] * rng.randint(1, 2)
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            revised = rng.choice(
                [
                    f"{value:.2f}",
                    f" {value:.3f} ",
                    f"{value + 0.1:.2f}",
                    None,
                    "欠測",
                    "1,204.5",
                ]
            )
            rows.append(
                (
                    station_id,
                    ts_text,
                    revised,
                    None,
                    rng.choice([False, False, None]),
                    datetime(2021, rng.randint(1, 2), 1),
                )
            )
    return rows


def _make_simple_downloads(
    station_id: str, timestamps: list[datetime], values: list[float]
) -> list[tuple]:
    retrieved_at = datetime(2022, 1, 1)
    return [
        (station_id, f"{ts:%Y-%m-%d %H:%M}", str(value), None, False, retrieved_at)
        for ts, value in zip(timestamps, values)
    ]


def _make_malformed_time_downloads(
    station_id: str, *ts_texts: str | None
) -> list[tuple]:
    return [
        (station_id, ts_text, "1", None, False, datetime(2023, 1, 1))
        for ts_text in ts_texts
    ]


def _make_level_downloads() -> list[tuple]:
    obs_start = FLOOD_START - timedelta(hours=2)
    return [
        *_make_revised_downloads(
            "001", steps(SPAN_BOUNDARY - timedelta(days=4), 52 * 24, 60)
        ),
        *_make_revised_downloads("01", steps(obs_start, 54, 15)),
        *_make_revised_downloads("1", steps(obs_start, 54, 37)),
        *_make_revised_downloads("chained", steps(obs_start, 54, 60)),
        *_make_revised_downloads("level-sim", steps(obs_start, 54, 60)),
        *_make_revised_downloads("far", steps(obs_start, 54, 60)),
        *_make_revised_downloads("bad-level", steps(obs_start, 20, 60)),
        *_make_simple_downloads("no-kp", [FLOOD_START + timedelta(hours=5)], [3.0]),
        *_make_simple_downloads("level-obs", steps(obs_start, 30, 60), [0.1] * 31),
        *_make_simple_downloads(
            "worded",
            steps(SPAN_BOUNDARY - timedelta(days=33), 70 * 24, 180),
            [2.5, 2.6, 2.6] * 200,
        ),
        *_make_simple_downloads(
            "stuck", steps(SPAN_BOUNDARY - timedelta(hours=33), 33, 180), [1.0] * 12
        ),
        *_make_simple_downloads(
            "nearly-stuck",
            steps(SPAN_BOUNDARY - timedelta(hours=6), 30, 180),
            [1.0] * 11,
        ),
        *_make_simple_downloads(
            "spiky",
            steps(SPAN_BOUNDARY - timedelta(hours=1), 5, 60),
            [0.1, 2.0, 0.1, 1.1, 0.1, 5.0],
        ),
        *_make_simple_downloads(
            "old", steps(datetime(1969, 12, 31, 20), 8, 60), [0.5, 0.7, 0.6] * 3
        ),
        *_make_malformed_time_downloads("001", None, ""),
        *_make_malformed_time_downloads("bad-level", "2021-03-13 24:00"),
        *_make_malformed_time_downloads("bad-flow", "2021/03/13 10:00"),
    ]


def _make_discharge_downloads() -> list[tuple]:
    return [
        *_make_revised_downloads(
            "001", steps(SPAN_BOUNDARY - timedelta(days=2), 50 * 24, 180), 30, 6
        ),
        *_make_revised_downloads("01", steps(FLOOD_START, 48, 30), 31, 7),
        *_make_revised_downloads("chained", steps(FLOOD_START, 48, 60), 25, 9),
        *_make_simple_downloads(
            "no-kp", steps(FLOOD_START + timedelta(hours=2), 1, 60), [-5.0, 5.0]
        ),
        *_make_malformed_time_downloads("bad-flow", "2021-02-30 10:00"),
    ]


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a ZIP archive containing the given members."""
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
