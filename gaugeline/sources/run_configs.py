"""Parse per-run YAML files into a typed manifest. A bad file produces an error row instead of failing the job."""

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_replace, when
from pyspark.sql.pandas.types import from_arrow_type

from gaugeline.functions.columns import with_columns_once
from gaugeline.functions.parsing import number
from gaugeline.functions.paths import resolve_path
from gaugeline.operators.runs import DEFAULT_MAX_DISTANCE_M
from gaugeline.session import spread
from gaugeline.sources.raw_files import read_contents

try:
    import yaml
except ImportError:
    yaml = None

_DIR_KEYS = ("result_dir", "wis_output_dir", "output_dir")
_REQUIRED_KEYS = ("event_name", "water_system", "waterlevel_csv", *_DIR_KEYS)
_SETTING_KEYS = (*_REQUIRED_KEYS, "discharge_csv", "study", "cap")
_PARSED_CONFIG_TYPE = pa.struct(
    dict.fromkeys(("state", "reason", *_SETTING_KEYS), pa.string())
)
_INVALID_MAX_DISTANCE_MESSAGE = "max_distance_m is not a finite number"


def _validate_settings(document: dict) -> dict:
    """Return a config's settings as UTF-8 encoded text, or raise a ValueError naming the first invalid one."""
    match = {} if document.get("match") is None else document["match"]
    if not isinstance(match, dict):
        raise ValueError("match is not a mapping")
    max_distance = match.get("max_distance_m", DEFAULT_MAX_DISTANCE_M)
    if type(max_distance) not in (int, float, str):
        raise ValueError(_INVALID_MAX_DISTANCE_MESSAGE)
    settings = {"cap": str(max_distance).encode()}
    for name in _SETTING_KEYS[:-1]:
        if isinstance(value := document.get(name), str):
            settings[name] = value.encode()
        elif name in _REQUIRED_KEYS or (name == "discharge_csv" and value is not None):
            raise ValueError(f"{name} is {'missing' if value is None else 'not text'}")
    return settings


@cache
def _build_yaml_loader() -> type:
    class Loader(yaml.SafeLoader):
        def flatten_mapping(self, node: yaml.MappingNode) -> None:
            """Deduplicate merged entries so that nested merge keys cannot exhaust memory."""
            super().flatten_mapping(node)
            node.value = list(dict.fromkeys(reversed(node.value)))[::-1]

    return Loader


def _parse_config(text: bytes | None) -> dict:
    try:
        document = yaml.load((text or b"").decode("utf-8-sig"), _build_yaml_loader())
    # PyYAML can raise any built-in exception when a scalar does not match its tag. Only bad input can fail here.
    except Exception as error:
        return {
            "state": "unreadable",
            "reason": " ".join(str(error).split()).encode(errors="replace"),
        }
    if not isinstance(document, dict):
        return {
            "state": "unreadable",
            "reason": "the file is absent or holds no mapping",
        }
    try:
        return {"state": "ok", **_validate_settings(document)}
    except ValueError as error:
        return {"state": "invalid", "reason": str(error)}


def _parse_config_batch(texts: pa.Array) -> pa.Array:
    return pa.array(map(_parse_config, texts.to_pylist()), _PARSED_CONFIG_TYPE)


def parse_configs(configs: DataFrame, base_dir: str) -> DataFrame:
    """Parse raw ``run_configs`` rows, setting ``state`` to 'ok', or to 'unreadable' or 'invalid' with a ``reason``.

    Only 'ok' rows have settings. Directories are resolved against ``base_dir`` regardless of the config file's
    location, and the two solver file paths against the result directory.
    """
    if yaml is None:
        raise ImportError("Reading run configurations needs the PyYAML package.")
    parsed = arrow_udf(_parse_config_batch, from_arrow_type(_PARSED_CONFIG_TYPE))(
        col("text").cast("binary")
    )
    df = (
        spread(configs, "config_id")
        .withColumn("parsed", parsed)
        .select("config_id", "path", "parsed.*")
    )
    is_ok = col("max_distance_m").isNotNull()
    df = with_columns_once(df, max_distance_m=number("cap")).withColumns(
        {
            "state": when(is_ok | (col("state") != "ok"), col("state")).otherwise(
                "invalid"
            ),
            "reason": when(
                ~is_ok, coalesce("reason", lit(_INVALID_MAX_DISTANCE_MESSAGE))
            ),
            **{name: when(is_ok, col(name)) for name in _SETTING_KEYS},
        }
    )
    resolved_dirs = {
        name: resolve_path(lit(base_dir), regexp_replace(name, r"^\z", "."))
        for name in _DIR_KEYS
    }
    return df.withColumns(resolved_dirs).select(
        *("config_id", "path", "state", "event_name", "water_system", *_DIR_KEYS),
        resolve_path("result_dir", "waterlevel_csv").alias("waterlevel_path"),
        resolve_path("result_dir", "discharge_csv").alias("discharge_path"),
        *("max_distance_m", "study", "reason"),
    )


def to_model_runs(manifest: DataFrame) -> DataFrame:
    """Convert valid ``parse_configs`` rows to the raw ``model_runs`` schema, using ``config_id`` as ``run_id``."""
    return manifest.where("state = 'ok'").selectExpr(
        *("config_id AS run_id", "event_name", "study", "water_system", "result_dir"),
        *(
            "waterlevel_path AS waterlevel_csv",
            "discharge_path AS discharge_csv",
            "max_distance_m",
            "output_dir",
        ),
    )


def read_config_files(
    spark: SparkSession, paths: Sequence[str], root: str
) -> DataFrame:
    """Read files into the raw ``run_configs`` table. The ID is a hash of the path, so it is stable across batches."""
    paths_df = spark.createDataFrame(pa.table({"file_path": sorted(set(paths))}))
    return paths_df.join(read_contents(paths_df, root), "file_path", "left").selectExpr(
        "shiftrightunsigned(xxhash64(file_path), 1) AS config_id",
        "file_path AS path",
        "string(content) AS text",
    )
