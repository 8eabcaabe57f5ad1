"""Brute-force reference checks for the jobs that process run configurations, layered GeoPackages and ZIP archives."""

import io
import math
import posixpath
import re
import sqlite3
import struct
import tempfile
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from operator import itemgetter

import pandas as pd
import pyarrow.parquet as pq
import yaml

from gaugeline.sources.tables import SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, run_sql_definition

DIR_KEYS = ("result_dir", "wis_output_dir", "output_dir")


def _join_path(directory: str, name: str) -> str:
    return posixpath.normpath(posixpath.join(directory, name)).replace("//", "/")


def _read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _parse_settings(text: str | None) -> dict:
    try:
        config = yaml.safe_load(text or "")
    except yaml.YAMLError:
        config = None
    if not isinstance(config, dict):
        return {"state": "unreadable"}
    match_config = {} if config.get("match") is None else config["match"]
    max_distance = (
        str(match_config.get("max_distance_m", 200))
        if isinstance(match_config, dict)
        else ""
    )
    required_values = [
        config.get(key)
        for key in ("event_name", "water_system", "waterlevel_csv", *DIR_KEYS)
    ]
    is_number = re.fullmatch(
        r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", max_distance, re.ASCII
    ) and math.isfinite(float(max_distance))
    if not (
        is_number
        and {*map(type, required_values)} == {str}
        and isinstance(config.get("discharge_csv"), str | None)
    ):
        return {"state": "invalid"}
    directories = {key: _join_path("/hydro/tool", config[key]) for key in DIR_KEYS}
    files = {
        f"{variable}_path": config.get(f"{variable}_csv") or None
        for variable in ("waterlevel", "discharge")
    }
    paths = {
        column: name and _join_path(directories["result_dir"], name)
        for column, name in files.items()
    }
    passthrough = {key: config[key] for key in ("event_name", "water_system")}
    return {
        "state": "ok",
        **passthrough,
        **directories,
        **paths,
        "max_distance_m": float(max_distance),
    }


def _build_manifest(data_dir: str) -> list[dict]:
    return [
        row | _parse_settings(row["text"])
        for row in _read_rows(data_dir, "run_configs")
    ]


def ingest_run_configs(result: pd.DataFrame, data_dir: str) -> None:
    expected = [
        [row.get(column) for column in result.columns]
        for row in _build_manifest(data_dir)
    ]
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def _read_sections(path: str, content: bytes) -> list[dict]:
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(content)
        [(table, geometry_column, crs)] = conn.execute(
            "SELECT table_name, column_name, organization || ':' || organization_coordsys_id "
            "FROM gpkg_geometry_columns JOIN gpkg_spatial_ref_sys USING (srs_id)"
        )
        features = conn.execute(
            f'SELECT fid, 河川名, W05_002, KP, i_ID, "{geometry_column}" FROM "{table}"'
        ).fetchall()
    columns = (
        "catalog_path",
        "crs",
        "section_id",
        "river_name",
        "river_code",
        "kp",
        "i_id",
        "x",
        "y",
    )
    points = (
        struct.unpack("<dd" if blob[-21] else ">dd", blob[-16:]) if blob else ()
        for *_, blob in features
    )
    return [
        dict(zip(columns, (path, crs, *feature[:-1], *point)))
        for feature, point in zip(features, points)
    ]


def consolidate_survey_packages(result: pd.DataFrame, data_dir: str) -> None:
    expected, layer_counts = [], Counter()
    for package in sorted(
        _read_rows(data_dir, "section_packages"),
        key=itemgetter("received_at", "package_id"),
    )[::-1]:
        with suppress(sqlite3.Error):
            sections = _read_sections(
                package["catalog_path"], package["content"] or b"?"
            )
            layer_counts[package["catalog_path"]] += bool(sections)
            layer = {
                "layer": f"survey_{package['package_id']}",
                "layer_no": layer_counts[package["catalog_path"]],
            }
            expected += [
                row
                | layer
                | {"fid": row["section_id"], "is_default": layer["layer_no"] == 1}
                for row in sections
            ]
    assert_same_rows(result, pd.DataFrame(expected)[result.columns])


@contextmanager
def _extract_archives(
    data_dir: str, runs: list[dict]
) -> Iterator[tuple[str, set[str]]]:
    """Yield a temporary input directory for ``runs`` with their archived files restored, and the restored paths."""
    tables = {name: _read_rows(data_dir, name) for name in SCHEMAS} | {
        "model_runs": runs
    }
    archives = {
        row["archive_path"]: row["content"] for row in tables["result_archives"]
    }
    files = (
        (run["result_dir"], run[key])
        for run in runs
        for key in ("waterlevel_csv", "discharge_csv")
    )
    configured_paths = {
        _join_path(directory, name) for directory, name in files if name
    }
    restored_paths, catalogs = set(), {}
    for path in configured_paths - {row["file_path"] for row in tables["solver_lines"]}:
        directory, name = posixpath.split(path)
        with suppress(
            KeyError, zipfile.BadZipFile, zlib.error, sqlite3.Error, UnicodeError
        ):
            archive = zipfile.ZipFile(io.BytesIO(archives[f"{directory}/GPKG.zip"]))
            catalog_ref, *lines = archive.read(name).decode().splitlines()
            member = posixpath.normpath(catalog_ref.strip())
            catalog_path = f"/unzipped{directory}/{member.encode().hex()}"
            tables["solver_lines"] += [
                (path, line_no, line)
                for line_no, line in enumerate([catalog_path, *lines], start=1)
            ]
            restored_paths.add(path)
            catalogs[catalog_path] = _read_sections(catalog_path, archive.read(member))
    tables["cross_sections"] += [
        section for sections in catalogs.values() for section in sections
    ]
    with tempfile.TemporaryDirectory() as extracted_dir:
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[name]), f"{extracted_dir}/{name}.parquet"
            )
        yield extracted_dir, restored_paths


def read_result_archives(result: pd.DataFrame, data_dir: str) -> None:
    with _extract_archives(data_dir, _read_rows(data_dir, "model_runs")) as (
        extracted_dir,
        restored_paths,
    ):
        values, sources = (
            run_sql_definition(name, extracted_dir)
            for name in ("ingest_solver_output", "resolve_run_sources")
        )
        sections = pd.read_parquet(f"{extracted_dir}/cross_sections.parquet")
    section_stats = values.groupby(["run_id", "variable", "i_id"], as_index=False).agg(
        n_values=("ts", "size"),
        first_ts=("ts", "min"),
        last_ts=("ts", "max"),
        min_value=("value", "min"),
        max_value=("value", "max"),
    )
    available_sources = sources[~sources.state.isin(["file_missing", "not_configured"])]
    expected = (
        available_sources.merge(sections)
        .merge(section_stats, "left")
        .fillna({"n_values": 0})
    )
    expected["source"] = expected.file_path.isin(restored_paths).map(
        {True: "archive", False: "csv"}
    )
    assert_same_rows(result, expected[result.columns])


def validate_from_configs(result: pd.DataFrame, data_dir: str) -> None:
    manifest = _build_manifest(data_dir)
    aliases = {
        "run_id": "config_id",
        "waterlevel_csv": "waterlevel_path",
        "discharge_csv": "discharge_path",
    }
    runs = [
        row | {new: row[old] for new, old in aliases.items()}
        for row in manifest
        if row["state"] == "ok"
    ]
    with _extract_archives(data_dir, runs) as (extracted_dir, restored_paths):
        outcomes = run_sql_definition("validate_runs", extracted_dir)
        files = run_sql_definition("solver_file_inventory", extracted_dir)
    files["source"] = files.file_path.isin(restored_paths).map(
        {True: "archive", False: "csv"}
    )
    expected = (
        pd.DataFrame(runs)
        .merge(outcomes)
        .merge(files, "left", left_on="waterlevel_path", right_on="file_path")
    )
    archive_paths = [
        row["archive_path"] for row in _read_rows(data_dir, "result_archives")
    ]
    has_archive = (expected.result_dir + "/GPKG.zip").isin(archive_paths)
    expected.loc[
        has_archive & (expected.discharge_state == "file_missing"), "status"
    ] = "failed"
    expected["source"] = expected.source.where(expected.source.notna(), None)
    bad_configs = result[result.status == "bad_config"]
    assert restored_paths and sorted(bad_configs.config_id) == sorted(
        row["config_id"] for row in manifest if row["state"] != "ok"
    )
    assert bad_configs.drop(columns=["config_id", "status"]).isna().all(axis=None)
    assert_same_rows(result.drop(bad_configs.index), expected[result.columns])
