"""Test column functions against Python's own parsing and path handling, and against known values."""

import itertools
import math
import posixpath
import re
from datetime import datetime

import pytest

from gaugeline.functions.clock import DAY, floor_to, to_micros, from_micros
from gaugeline.functions.display import format_fixed
from gaugeline.functions.grades import grade_columns
from gaugeline.functions.parsing import (
    parse_gauge_time,
    is_true,
    number,
    parse_solver_time,
)
from gaugeline.functions.paths import (
    to_safe_relative_path,
    normalize_path,
    resolve_path,
    sanitize_filename,
    storable_name,
)
from tests.support import make_df, iso_to_micros


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over values of column ``x`` and maps each input to its result."""

    def evaluate_expression(expression, values, data_type="string") -> dict:
        df = make_df(spark, ((value,) for value in values), f"x {data_type}").select(
            "x", expression.alias("y")
        )
        return dict(zip(*df.toArrow().to_pydict().values()))

    return evaluate_expression


def _generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_number_parses_only_finite_decimal_notation(evaluate):
    def parse_reference(text: str) -> float | None:
        is_decimal = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    edge_cases = [
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "-1e999",
        "0x1p3",
        "1_000",
        "1,204.5",
        "１２",
        "1\n",
        "\t1",
        "35.2N",
    ]
    texts = [*_generate_all_strings("1.+-e d", 5), *edge_cases]
    assert evaluate(number("x"), [*texts, None]) == {
        text: parse_reference(text) for text in texts
    } | {None: None}


def test_parse_gauge_time_requires_exact_format_and_valid_time(evaluate):
    def parse_reference(text: str) -> datetime | None:
        try:
            parsed = datetime.strptime(text, "%Y-%m-%d %H:%M")
        except ValueError:
            return None
        return parsed if parsed.isoformat(" ", "minutes") == text else None

    # A synthetic timestamp in New York's DST gap, corrupted at every position and pair of positions.
    valid = "2021-03-14 02:30"
    texts = {
        valid,
        "",
        valid + ":00",
        " " + valid,
        "2021-02-29 00:00",
        "2020-02-29 23:59",
        "2021-03-14 24:00",
    }
    for (i, j), (a, b) in itertools.product(
        itertools.combinations(range(16), 2), itertools.product("39 -+:.TZ\t", repeat=2)
    ):
        texts |= {
            valid[:i] + a + valid[i + 1 :],
            valid[:j] + b + valid[j + 1 :],
            valid[:i] + a + valid[i + 1 : j] + b + valid[j + 1 :],
        }
    assert evaluate(parse_gauge_time("x"), texts) == {
        text: parse_reference(text) for text in texts
    }


def test_parse_solver_time_returns_wall_clock_microseconds(evaluate):
    expected = {
        1625961600.0: iso_to_micros("2021-07-11"),
        0.0: 0,
        1.0000004: 1_000_000,
        1.9999996: 2_000_000,
        9e9: 9 * 10**15,
    }
    expected |= {-0.5: None, 9e9 + 1: None, 1e300: None}
    assert evaluate(parse_solver_time("x"), expected, "double") == expected


def test_clock_functions_ignore_session_time_zone(evaluate):
    times = {
        iso_to_micros(text): datetime.fromisoformat(text)
        for text in ("2021-03-14 02:30:00.000001", "1969-12-31 23:00", "9999-01-01")
    }
    assert evaluate(from_micros("x"), times, "bigint") == times
    assert evaluate(to_micros("x"), times.values(), "timestamp_ntz") == {
        time: t for t, time in times.items()
    }
    assert evaluate(floor_to("x", DAY), [-1, 0, DAY - 1], "bigint") == {
        -1: -DAY,
        0: 0,
        DAY - 1: 0,
    }


def test_is_true_accepts_only_true_ignoring_case_and_whitespace(evaluate):
    expected = {
        "TRUE": True,
        " true\t": True,
        "\N{IDEOGRAPHIC SPACE}True": True,
        "1": False,
        "": False,
        None: False,
    }
    assert evaluate(is_true("x"), expected) == expected


def test_normalize_path_matches_posix_normpath(evaluate):
    paths = _generate_all_strings("/.a", 8)
    assert evaluate(normalize_path("x"), paths) == {
        path: posixpath.normpath(path).replace("//", "/") for path in paths
    }


def test_resolves_paths_against_base_directory(spark):
    cases = [
        ("/a/b/", "../c", "/a/c"),
        ("/a", "/z", "/z"),
        ("", "c", "c"),
        ("/a", "", None),
        ("/a", None, None),
    ]
    df = make_df(spark, cases, "folder string, name string, path string")
    assert df.filter(~resolve_path("folder", "name").eqNullSafe(df.path)).isEmpty()


def test_sanitization_prevents_path_traversal(evaluate):
    expected = {"../../etc": "etc", "/a//b/": "a/b", "_a/.b/c:d": "-_a/-.b/c_d"}
    assert evaluate(to_safe_relative_path("x"), expected) == expected
    assert list(evaluate(sanitize_filename("x"), ['a\\/:*?"<>|𠮷']).values()) == [
        "a_________𠮷"
    ]


def test_long_filenames_are_truncated_without_collisions(evaluate):
    names = evaluate(
        storable_name("x"), [f"{'川' * 90}{middle}{'川' * 90}\0.svg" for middle in "ab"]
    ).values()
    assert len(set(names)) == 2 and all(
        len(name.encode()) <= 255 and name.endswith("川_.svg") for name in names
    )


def test_grade_thresholds_are_exclusive(evaluate):
    expected = {
        0.76: "Very good",
        0.75: "Good",
        0.65: "Satisfactory",
        0.5: "Unsatisfactory",
        -5.0: "Unsatisfactory",
    }
    assert evaluate(grade_columns("x")[0], expected, "double") == expected
    assert (
        list(evaluate(grade_columns("x")[1], [None, math.nan], "double").values())
        == ["#d9d9d9"] * 2
    )


def test_format_fixed_rounds_half_to_even_and_preserves_sign(evaluate):
    expected = {
        0.125: "+0.12",
        0.135: "+0.14",
        2.675: "+2.68",
        0.1250000001: "+0.12",
        -0.001: "-0.00",
        -1e-12: "+0.00",
    }
    expected |= {1234567.0: "+1234567.00", -1e30: "-1" + "0" * 30 + ".00", None: None}
    assert evaluate(format_fixed("x", 2, signed=True), expected, "double") == expected
    assert evaluate(format_fixed("x", 0), [2.5, 30.0], "double") == {
        2.5: "2",
        30.0: "30",
    }
