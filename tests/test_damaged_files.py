"""Test that malformed configs and archives are rejected with a reason instead of failing the job. Inputs are synthetic."""

import io
import zipfile

import pyarrow as pa
import pytest
from gaugeline.sources.run_configs import parse_configs
from gaugeline.sources.tables import SCHEMAS
from tests.support import make_df

VALID_CONFIG_TEMPLATE = "{event_name: e, result_dir: r, waterlevel_csv: h, wis_output_dir: w, water_system: s, output_dir: o, %s}"
LINES = "p.gpkg\nTIME,1\n" + "".join(f"{second},1.5\n" for second in range(40))


def test_pathological_yaml_does_not_fail_job(spark):
    nested_merges = ", ".join(
        f"m{level}: &m{level} {{<<: [*m{level - 1}, *m{level - 1}]}}"
        for level in range(1, 60)
    )
    expected_states = {
        "note: " + "1:" * 200 + "1.0": "unreadable",
        "note: " + "[" * 5000: "unreadable",
        "note: 2021-13-45": "unreadable",
        'note: !!float "\\ud800"': "unreadable",
        "note: !!python/object/apply:os.getcwd []": "unreadable",
        "match: {max_distance_m: 0x" + "f" * 5000 + "}": "invalid",
        'discharge_csv: "\\ud800"': "invalid",
        f"m0: &m0 {{max_distance_m: 7}}, {nested_merges}, match: *m59": "ok",
    }
    configs_df = make_df(
        spark,
        [
            (i, "", VALID_CONFIG_TEMPLATE % text)
            for i, text in enumerate(expected_states)
        ],
        SCHEMAS["run_configs"],
    )
    parsed = parse_configs(configs_df, "/").orderBy("config_id").collect()
    assert [row.state for row in parsed] == list(expected_states.values())
    assert all(row.reason for row in parsed[:-1]) and parsed[-1].max_distance_m == 7
