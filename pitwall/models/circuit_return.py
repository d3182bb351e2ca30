"""Predict whether a circuit will host again next season, using logistic regression on its hosting history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.scratch import materialize

# Lookback windows for a circuit's hosting rate, in seasons before the current one.
_LOOKBACKS = (1, 3, 10)


def hosting_history(races: DataFrame) -> DataFrame:
    """Return race_count, hosts_next and point-in-time `history` features per circuit and hosted season."""
    seasons = (
        races.select("circuit_id", "race_year")
        .dropna()
        .groupBy("circuit_id", "race_year")
    )
    year = F.col("race_year").cast("bigint")
    circuit_window = Window.partitionBy("circuit_id").orderBy(year)

    def count_hosted_seasons(first_offset: int, last_offset: int) -> Column:
        return F.count("*").over(circuit_window.rangeBetween(first_offset, last_offset))

    history = F.array(
        F.log("race_count"),
        *(count_hosted_seasons(-lookback, -1) / lookback for lookback in _LOOKBACKS),
        F.log(
            F.sum("race_count").over(circuit_window.rangeBetween(-max(_LOOKBACKS), 0))
        ),
        F.log(count_hosted_seasons(Window.unboundedPreceding, 0)),
        F.log1p(year - F.min(year).over(circuit_window)),
    )
    race_counts = seasons.agg(F.count("*").alias("race_count"))
    return race_counts.withColumns(
        {"hosts_next": count_hosted_seasons(1, 1) > 0, "history": history}
    )


def predict_returns(races: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Score host circuits from `first_year` to `last_year`, training only on races up to and including `first_year`.

    If there is no earlier season to train on, every probability defaults to 0.5.
    """
    year = F.col("race_year")
    histories = materialize(hosting_history(races.filter(year <= last_year + 1)))
    seasons = histories.withColumn("features", array_to_vector("history"))
    train_df = seasons.filter(year < first_year).select(
        "features", F.col("hosts_next").cast("double").alias("label")
    )
    scored = seasons.filter(year.between(first_year, last_year))
    if train_df.isEmpty():
        probability = F.lit(0.5)
    else:
        model = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
        ).fit(train_df)
        scored = model.transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select(
        "circuit_id",
        "race_year",
        "race_count",
        "hosts_next",
        probability.alias("return_probability"),
    )
