"""Precipitation classifier based on measurements other than the rain gauge."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.numbers import is_trace, parse_valid_measure, to_number
from isotach.operators.observations import dated_readings
from isotach.schema import (
    DEW_POINT,
    HUMIDITY,
    PRECIPITATION,
    PRESSURE,
    TEMPERATURE,
    WIND_SPEED,
)
from isotach.sources.store import Store
from isotach.workspace import spooled

TEST_FROM = datetime.date(2024, 1, 1)
ROC_STEPS = 10_000


def classify_precipitation(
    observations: DataFrame, output_path: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Train on labelled reports before ``test_from`` and score all reports from that date on.

    ``probability`` is the prediction and ``wet`` is the rain gauge label, or null if there is none.
    Out-of-range inputs are treated as missing. Writes the logistic regression ``model``, the
    returned ``scores`` and their ``accuracy`` to ``output_path``.
    """
    amount = to_number(PRECIPITATION)
    reports = dated_readings(
        observations,
        station="STATION",
        wet=F.when(is_trace(PRECIPITATION), True).when(amount >= 0, amount > 0),
        humidity=parse_valid_measure(HUMIDITY),
        temperature=parse_valid_measure(TEMPERATURE),
        dew_point=parse_valid_measure(DEW_POINT),
        pressure=parse_valid_measure(PRESSURE),
        wind=parse_valid_measure(WIND_SPEED),
    )
    store = Store(observations.sparkSession, output_path)
    with spooled(reports.drop("lat", "lon", "month")) as inputs:
        probability = _fit_classifier(
            store, inputs.filter(F.col("day") < test_from).dropna(subset="wet")
        )
        test_df = inputs.filter(F.col("day") >= test_from)
        scored = test_df.select(
            "station", "observed_at", "wet", probability.alias("probability")
        )
        scored = store.replace("scores", scored)
    store.replace("accuracy", area_under_curve(scored))
    store.commit()
    return scored


def area_under_curve(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts and the ROC AUC, approximated from binned scores."""
    wet, dry = F.col("wet"), F.col("dry")
    # The number of bins is fixed, so a single-partition window is safe.
    cumulative_dry = F.sum(dry).over(
        Window.partitionBy(F.col("step").isNull()).orderBy("step")
    )
    pair_count = F.sum(wet).cast("double") * F.sum(dry)
    return (
        scored.groupBy(F.floor(F.col("probability") * ROC_STEPS).alias("step"))
        .agg(F.count_if(wet).alias("wet"), F.count_if(~wet).alias("dry"))
        .withColumn("beaten", cumulative_dry - dry / 2)
        .agg(
            F.sum(wet).alias("wet_reports"),
            F.sum(dry).alias("dry_reports"),
            F.try_divide(F.sum(wet * F.col("beaten")), pair_count).alias(
                "area_under_curve"
            ),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build features centred on typical values, missing indicators and a near-saturation term."""
    dew_point_spread = F.abs(F.col("temperature") - F.col("dew_point"))
    humidity = F.coalesce("humidity", 100 * F.exp(-dew_point_spread / 27))
    centred = {
        "humidity": humidity - 75,
        "pressure": F.col("pressure") - 29.92,
        "temperature": F.col("temperature") - 55,
        "wind": F.col("wind") - 9,
    }
    return {
        **{name: F.coalesce(value, F.lit(0.0)) for name, value in centred.items()},
        **{
            f"{name}_missing": value.isNull().cast("double")
            for name, value in centred.items()
        },
        "near_saturation": F.greatest(humidity - 85, F.lit(0.0)),
    }


def _fit_classifier(store: Store, train_df: DataFrame) -> Column:
    """Fit and save the model; return its probability expression, or 0.5 with no training data."""
    if train_df.isEmpty():
        return F.lit(0.5)
    features = _build_features()
    vectors = array_to_vector(F.array(*features.values())).alias("features")
    labelled = train_df.select(vectors, F.col("wet").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, tol=1e-5, family="binomial").fit(labelled)
    model.save(store.new_folder("model"))
    store.notes["features"] = list(features)
    terms = zip(features.values(), model.coefficients.toArray().tolist())
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
