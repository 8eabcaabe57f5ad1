"""Ensemble weights for the blend of a study's variants that best fits the observations.

The weights are non-negative and sum to one, so the optimal blend is the minimum-norm point in the convex
hull of the members' error vectors. It is found by column generation: solve a small working set of members
exactly, scan the data once for other members that could reduce the error, and add those to the set.
A study that fits in the initial working set converges in one iteration.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    expr,
    inline,
    pandas_udf,
    sort_array,
)

from gaugeline.functions.columns import named_exprs
from gaugeline.operators.ranking import top_n_per_group
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.variables import WATERLEVEL

MEMBERS_PER_STEP = 32

_MEMBER_KEY = ["study", "run_id"]
_POINT_KEY = ["study", "station_id", "t"]
# A blend has converged when no member can reduce its error by more than this fraction, or its RMSE is negligible.
_RELATIVE_GAP = 5e-4
_NEGLIGIBLE_RMSE = 1e-10


def best_mix(products: np.ndarray) -> np.ndarray:
    """Return the weights that minimize the blend's error, given the flattened Gram matrix of the members' errors.

    Scaling the errors to unit norm and adding the sum of the weights as an extra coordinate gives a non-negative
    least squares problem, solved by the active-set method of Lawson and Hanson (1974).
    """
    num_members = round(len(products) ** 0.5)
    gram = products.reshape(num_members, num_members)
    norms = np.sqrt(gram.diagonal())
    if norms.min() == 0 or not np.isfinite(gram).all():
        return np.eye(num_members)[norms.argmin()]
    target = norms.min() / norms
    normal_matrix = gram / np.outer(norms, norms) + np.outer(target, target)
    coefs = np.zeros(num_members)
    seen_supports = set()
    # Each step reduces the error, so a support set can only recur through rounding error at the optimum.
    while (support := (coefs > 0).tobytes()) not in seen_supports:
        seen_supports.add(support)
        neg_gradient = np.where(coefs > 0, 0, target - normal_matrix @ coefs)
        if neg_gradient.max() <= 1e-15:
            break
        in_support = (coefs > 0) | (np.arange(num_members) == neg_gradient.argmax())
        while True:
            trial = np.zeros(num_members)
            trial[in_support] = np.linalg.lstsq(
                normal_matrix[np.ix_(in_support, in_support)],
                target[in_support],
                rcond=None,
            )[0]
            if trial.min() >= 0:
                break
            step_limits = np.divide(
                coefs, coefs - trial, out=np.full(num_members, np.inf), where=trial < 0
            )
            coefs += step_limits.min() * (trial - coefs)
            in_support[step_limits.argmin()] = False
        coefs = trial
    return coefs * target / (coefs @ target)


def _compute_partial_gram_matrices(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        errors = {
            study: np.stack(vectors)
            for study, vectors in batch.groupby("study")["errors"]
        }
        yield pd.DataFrame(
            {
                "study": list(errors),
                "products": [(matrix.T @ matrix).ravel() for matrix in errors.values()],
            }
        )


def _solve_blend_weights(products: pd.Series) -> pd.Series:
    return products.map(best_mix)


def _solve_working_sets(errors: DataFrame, working_set: DataFrame) -> DataFrame:
    """Return the optimal ``weight`` of each member in each study's working set."""
    gram_matrices = (
        errors.join(working_set, _MEMBER_KEY, "left_semi")
        .groupBy(*_POINT_KEY)
        .agg(expr("sort_array(collect_list(struct(run_id, error))).error AS errors"))
        .select("study", "errors")
        .mapInPandas(
            _compute_partial_gram_matrices, "study string, products array<double>"
        )
        .selectExpr("study", "posexplode(products) AS (place, product)")
        .groupBy("study", "place")
        .agg(F.sum("product").alias("product"))
        .groupBy("study")
        .agg(
            expr("sort_array(collect_list(struct(place, product))).product AS products")
        )
    )
    return (
        working_set.groupBy("study")
        .agg(sort_array(collect_list("run_id")).alias("run_id"))
        .join(gram_matrices, "study")
        .withColumn(
            "weight", pandas_udf(_solve_blend_weights, "array<double>")("products")
        )
        .select("study", inline(arrays_zip("run_id", "weight")))
    )


def _evaluate_members(
    errors: DataFrame, members: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add each member's weight, its blend's RMSE and whether adding it to the working set would reduce the error."""
    blend_errors = (
        errors.join(weights, _MEMBER_KEY)
        .groupBy(*_POINT_KEY)
        .agg(expr("sum(weight * error) AS blend_error"))
    )
    member_stats = (
        errors.join(blend_errors, _POINT_KEY)
        .groupBy(*_MEMBER_KEY)
        .agg(
            *named_exprs(
                agreement="avg(error * blend_error)",
                blend_rmse_m="sqrt(avg(blend_error * blend_error))",
            )
        )
    )
    reduces_error = (
        f"weight IS NULL AND blend_rmse_m > {_NEGLIGIBLE_RMSE}D "
        f"AND agreement < pow(blend_rmse_m, 2) * (1 - {_RELATIVE_GAP}D)"
    )
    return (
        members.join(member_stats, _MEMBER_KEY)
        .join(weights, _MEMBER_KEY, "left")
        .withColumn("would_help", expr(reduces_error))
    )


def _compute_errors_at_common_points(pairs: DataFrame, studies: DataFrame) -> DataFrame:
    """Return each member's errors at the points shared by all members of its study."""
    errors = materialize(
        pairs.join(studies, "run_id").selectExpr(
            *_POINT_KEY, "run_id", "sim - obs AS error"
        ),
        "errors",
    )
    member_counts = (
        errors.groupBy("study")
        .agg(*named_exprs(members="count(DISTINCT run_id)"))
        .where("members > 1")
    )
    common_points = (
        errors.groupBy(*_POINT_KEY)
        .count()
        .join(member_counts, "study")
        .where("count = members")
    )
    return materialize(
        errors.join(common_points, _POINT_KEY, "left_semi"), "common-errors"
    )


def fit_blend_weights(
    pairs: DataFrame, studies: DataFrame, members_per_step: int = MEMBERS_PER_STEP
) -> DataFrame:
    """Return each study member's RMSE, its weight in the optimal blend and the blend's RMSE."""
    errors = _compute_errors_at_common_points(pairs, studies)
    members = materialize(
        errors.groupBy(*_MEMBER_KEY).agg(
            *named_exprs(n_points="count(*)", member_rmse_m="sqrt(avg(error * error))")
        ),
        "members",
    )
    working_set = top_n_per_group(
        members, ["study"], ["member_rmse_m", "run_id"], members_per_step
    )
    converged = []
    while True:
        weights = materialize(
            _solve_working_sets(errors, working_set.select(*_MEMBER_KEY)), "weights"
        )
        evaluated = materialize(_evaluate_members(errors, members, weights), "blends")
        new_members = top_n_per_group(
            evaluated.where("would_help"),
            ["study"],
            ["agreement", "run_id"],
            members_per_step,
        )
        converged.append(
            evaluated.join(new_members.select("study"), "study", "left_anti")
        )
        if new_members.isEmpty():
            break
        working_set = (
            evaluated.where("weight > 0")
            .join(new_members.select("study"), "study", "left_semi")
            .unionByName(new_members)
        )
    blends = reduce(DataFrame.unionByName, converged)
    # Floating-point summation order varies between members, so report a single blend RMSE per study.
    study_rmse = blends.groupBy("study").agg(
        F.max("blend_rmse_m").alias("blend_rmse_m")
    )
    member_weights = blends.selectExpr(
        *_MEMBER_KEY, "n_points", "member_rmse_m", "coalesce(weight, 0D) AS weight"
    )
    return member_weights.join(study_rmse, "study")


def ensemble_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blend weights of each study's variants that best fit the observed water levels."""
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    return fit_blend_weights(validation.pairs, validation.studies)
