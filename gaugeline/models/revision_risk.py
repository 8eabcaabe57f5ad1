"""Predict which provisional water levels a review will change or withdraw."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, lit, when

from gaugeline.analyses.records import review_cases
from gaugeline.functions.clock import DAY, SPAN, from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.observations import parse_downloads
from gaugeline.operators.ordered import assign_overlapping_blocks
from gaugeline.session import materialize
from gaugeline.sources.tables import Inputs
from gaugeline.variables import WATERLEVEL

# Samples whose day of the month is divisible by this value form the test set.
TEST_DAY_STEP = 4

_CONTEXT_WINDOW = DAY
_SPIKE_HEIGHT_SQL = (
    "if(above_prev * above_next > 0, least(abs(above_prev), abs(above_next)), 0D)"
)
# Features use only provisional rows because they must be available before the review.
_FEATURES = {
    "estimated": "double(flag <=> '*')",
    "spike": f"least({_SPIKE_HEIGHT_SQL}, 1D)",
    "flat": "double(above_prev <=> 0D AND above_next <=> 0D)",
    "movement": "least(coalesce(least(abs(above_prev), abs(above_next)), 0D), 1D)",
    "height": "least(greatest(value, -10D), 10D)",
}


def predict_revision_risks(downloads: DataFrame) -> DataFrame:
    """Return each provisional value with its ``role``, ``revised`` label and logistic regression ``risk`` score."""
    time_window = Window.partitionBy("station_id", "block").orderBy("t")
    t, value = col("t"), col("value")
    neighbour_diffs = {
        name: when(
            F.abs(t - shift(t).over(time_window)) <= _CONTEXT_WINDOW,
            value - shift(value).over(time_window),
        )
        for name, shift in (("above_prev", lag), ("above_next", lead))
    }
    labels = {
        "role": f"if(outcome = 'pending', outcome, if(day(ts) % {TEST_DAY_STEP} = 0, 'test', 'train'))",
        "revised": "if(outcome = 'pending', NULL, outcome != 'confirmed')",
    }
    samples = materialize(
        assign_overlapping_blocks(
            review_cases(downloads),
            SPAN,
            look_back=_CONTEXT_WINDOW,
            look_ahead=_CONTEXT_WINDOW,
        )
        .withColumns({**neighbour_diffs, "ts": from_micros("t")})
        .filter("at_home")
        .select("station_id", "ts", "value", *named_exprs(**labels, **_FEATURES)),
        "review-cases",
    )
    samples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(samples)
    train_df = samples.filter("role = 'train'").withColumn(
        "label", col("revised").cast("double")
    )
    revision_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if 0 < revision_rate < 1:
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
        scored = model.transform(samples).withColumn(
            "risk", vector_to_array(col("probability"))[1]
        )
    else:
        scored = samples.withColumn("risk", lit(revision_rate))
    return scored.select("station_id", "ts", "value", *labels, "risk")


def revision_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provisional water level's revision probability, so scores that depend on it can be flagged."""
    return predict_revision_risks(
        parse_downloads(Inputs(spark, data_dir), [WATERLEVEL])
    )
