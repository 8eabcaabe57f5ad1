"""Confidence intervals for the Nash-Sutcliffe efficiency (NSE) using the block bootstrap (Carlstein, 1986)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    posexplode,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from gaugeline.functions.clock import HOUR, floor_to
from gaugeline.functions.columns import named_exprs
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize, spread
from gaugeline.variables import SERIES_KEYS, WATERLEVEL

BLOCK_LENGTH = 3 * HOUR
MIN_BLOCKS = 8
RESAMPLES = 640
INTERVAL_QUANTILES = (0.05, 0.95)
BLOCKS_PER_CHUNK = 1024

_BLOCK_AGGREGATES = {
    "size": "double(count(*))",
    "mean": "avg(obs)",
    "scatter": "var_pop(obs) * count(*)",
    "squared_error": "sum((sim - obs) * (sim - obs))",
    "low": "min(obs)",
    "high": "max(obs)",
}
# Terms summed over the blocks of a resample. Observations are centred per series to avoid catastrophic cancellation.
_SUM_TERMS = {
    "size": "size",
    "total": "size * (mean - centre)",
    "squares": "scatter + size * pow(mean - centre, 2)",
    "squared_error": "squared_error",
}
_SAMPLE_STATS = (*_SUM_TERMS, "low", "high")
_ESTIMATE_COLUMNS = ("nse", "nse_low", "nse_high")


def _compute_resample_stats(
    blocks: np.ndarray,
    seed: int,
    chunk_id: int,
    total_blocks: int,
    blocks_per_chunk: int,
) -> np.ndarray:
    """Return one chunk's partial ``_SAMPLE_STATS`` (rows) for the original series and each resample (columns).

    All chunks of a series derive the same allocation of each resample's draws from the seed, then sample their own blocks.
    """
    num_blocks = blocks.shape[1]
    chunk_sizes = np.diff([*range(0, total_blocks, blocks_per_chunk), total_blocks])
    draw_counts = np.random.default_rng(seed).multinomial(
        total_blocks, chunk_sizes / total_blocks, RESAMPLES
    )[:, chunk_id]
    indices = np.random.default_rng([seed, chunk_id + 1]).integers(
        num_blocks, size=draw_counts.sum()
    )
    weights = np.bincount(
        np.repeat(np.arange(RESAMPLES), draw_counts) * num_blocks + indices,
        minlength=RESAMPLES * num_blocks,
    )
    weights = np.vstack([np.ones(num_blocks), weights.reshape(RESAMPLES, num_blocks)])
    *terms, low, high = blocks
    extremes = np.where(weights > 0, low, np.inf).min(axis=1), np.where(
        weights > 0, high, -np.inf
    ).max(axis=1)
    return np.stack([*((weights * term).sum(axis=1) for term in terms), *extremes])


def _estimate_nse_interval(stats: np.ndarray) -> list[float]:
    """Return the NSE of a full series and its confidence bounds, excluding resamples with zero variance."""
    size, total, sum_squares, squared_error = stats[:-2, stats[-2] < stats[-1]]
    nse = 1 - squared_error / (sum_squares - total**2 / size)
    return [nse[0], *np.quantile(nse[1:], INTERVAL_QUANTILES, method="inverted_cdf")]


def _resample_chunks(chunks: DataFrame, blocks_per_chunk: int) -> DataFrame:
    """Add ``values``, from ``_estimate_nse_interval`` for single-chunk series and ``_compute_resample_stats`` otherwise."""

    def resample(
        summaries: pa.Array,
        seeds: pa.Array,
        chunk_ids: pa.Array,
        block_counts: pa.Array,
    ) -> pa.Array:
        columns = np.stack(
            [summaries.flatten().field(name).to_numpy() for name in _SAMPLE_STATS]
        )
        per_chunk = np.split(
            columns, np.cumsum(summaries.value_lengths().to_numpy())[:-1], axis=1
        )
        values = []
        for blocks, seed, chunk_id, total_blocks in zip(
            per_chunk,
            seeds.to_pylist(),
            chunk_ids.to_pylist(),
            block_counts.to_pylist(),
        ):
            stats = _compute_resample_stats(
                blocks, seed, chunk_id, total_blocks, blocks_per_chunk
            )
            values.append(
                [_estimate_nse_interval(stats)]
                if total_blocks <= blocks_per_chunk
                else stats.T.tolist()
            )
        return pa.array(values, pa.list_(pa.list_(pa.float64())))

    seed = shiftrightunsigned(xxhash64(*SERIES_KEYS), 1)
    values = arrow_udf(resample, "array<array<double>>")(
        "summaries", seed, "chunk", "blocks"
    )
    return chunks.select(*SERIES_KEYS, "blocks", values.alias("values"))


def build_block_chunks(pairs: DataFrame, blocks_per_chunk: int) -> DataFrame:
    """Aggregate pairs into six statistics per block, grouped into rows of up to ``blocks_per_chunk`` blocks of one series."""
    ordered_window = Window.partitionBy(*SERIES_KEYS).orderBy("block")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "chunk": floor((row_number().over(ordered_window) - 1) / blocks_per_chunk),
        "blocks": count("*").over(series_window),
        "centre": avg("mean").over(series_window),
        "varies": F.min("low").over(series_window) < F.max("high").over(series_window),
    }
    return (
        pairs.groupBy(*SERIES_KEYS, floor_to("t", BLOCK_LENGTH).alias("block"))
        .agg(*named_exprs(**_BLOCK_AGGREGATES))
        .withColumns(window_columns)
        .filter(f"blocks >= {MIN_BLOCKS} AND varies")
        .transform(spread, *SERIES_KEYS, "chunk")
        .groupBy(*SERIES_KEYS, "chunk", "blocks")
        .agg(
            sort_array(
                collect_list(struct("block", *named_exprs(**_SUM_TERMS), "low", "high"))
            ).alias("summaries")
        )
    )


def compute_nse_intervals(
    pairs: DataFrame, blocks_per_chunk: int = BLOCKS_PER_CHUNK
) -> DataFrame:
    """Return each series' NSE with a 90% confidence interval. Sampling is seeded by the series key for reproducibility.

    Long series are resampled in chunks and Spark aggregates the partial sums, so row size stays bounded for any length.
    """
    group_keys = [*SERIES_KEYS, "blocks"]
    resampled = materialize(
        _resample_chunks(build_block_chunks(pairs, blocks_per_chunk), blocks_per_chunk),
        "resamples",
    )
    exploded = resampled.select(*group_keys, posexplode("values"))
    is_single_chunk = col("blocks") <= blocks_per_chunk
    bound_exprs = (
        f"percentile_disc({q}) WITHIN GROUP (ORDER BY if(pos > 0, nse, NULL))"
        for q in INTERVAL_QUANTILES
    )
    multi_chunk_estimates = (
        exploded.filter(~is_single_chunk)
        .withColumns({name: col("col")[i] for i, name in enumerate(_SAMPLE_STATS)})
        .groupBy(*group_keys, "pos")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_TERMS),
            expr("min(low) < max(high) AS varies"),
        )
        .filter("varies")
        .withColumn(
            "nse", expr("1 - try_divide(squared_error, squares - total * total / size)")
        )
        .groupBy(*group_keys)
        .agg(
            *named_exprs(
                **dict(zip(_ESTIMATE_COLUMNS, ("min_by(nse, pos)", *bound_exprs)))
            )
        )
    )
    estimate_columns = (
        col("col")[i].alias(name) for i, name in enumerate(_ESTIMATE_COLUMNS)
    )
    return (
        exploded.filter(is_single_chunk)
        .select(*group_keys, *estimate_columns)
        .unionByName(multi_chunk_estimates)
    )


def nse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% confidence interval for each water-level NSE, indicating how reliable a station's grade is."""
    return compute_nse_intervals(Validation.of(spark, data_dir, WATERLEVEL).pairs).drop(
        "variable"
    )
