"""Target transform, training and evaluation helpers shared by the two daily wind models."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.sources.store import Store


def sqrt_speed(speed: Column | str) -> Column:
    """Return the square root of a speed, which makes the residuals roughly symmetric.

    Least squares then estimates the median. The models treat out-of-range readings as missing.
    """
    return F.sqrt(speed)


def fit_speed_model(
    store: Store, train_df: DataFrame, features: dict[str, Column], fallback: Column
) -> Column:
    """Regress ``root`` on the features, save the ``model`` and return the predicted speed column.

    If ``train_df`` is empty, no model is fitted and ``fallback`` is used as the prediction on the
    square-root scale.
    """
    prediction = fallback
    if not train_df.isEmpty():
        vectors = array_to_vector(F.array(*features.values())).alias("features")
        regression = LinearRegression(labelCol="root", solver="normal", regParam=0.01)
        model = regression.fit(train_df.select(vectors, "root"))
        model.save(store.new_folder("model"))
        store.notes["features"] = list(features)
        terms = zip(features.values(), model.coefficients.toArray().tolist())
        prediction = sum(
            (feature * weight for feature, weight in terms), F.lit(model.intercept)
        )
    return F.pow(F.greatest(prediction, F.lit(0.0)), 2)


def mean_absolute_errors(scored: DataFrame, *prediction_cols: str) -> DataFrame:
    """Return one row with the count of ``days`` with an ``actual`` speed and each column's MAE."""
    errors = [
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in prediction_cols
    ]
    return scored.agg(F.count("actual").alias("days"), *errors)
