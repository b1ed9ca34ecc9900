"""How likely each starter is to finish on the podium, learned from past seasons."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.tables.sinks import stage

# Grid places told apart; those behind count as the last of them.
GRID_PLACES = 20
# A record of fewer starts is drawn towards the overall share of podiums.
TRUSTED_STARTS = 8
FIT_STEPS = 30


def _past_form(entries: DataFrame, who: str, share: float) -> DataFrame:
    """Log odds of a podium by the record of ``who`` in the seasons before, for each ``who`` and season."""
    before = Window.partitionBy(who).orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
    seasons = entries.where(F.col(who).isNotNull()).groupBy(who, "season").agg(
        F.count("podium").alias("starts"), F.sum("podium").alias("podiums"))
    starts, podiums = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("starts", "podiums"))
    odds = (podiums + TRUSTED_STARTS * share) / (starts - podiums + TRUSTED_STARTS * (1 - share))
    return seasons.select(who, "season", F.log(odds).alias(f"{who}_form"))


def _grid_place(place: int) -> Column:
    return F.coalesce((F.least("grid", F.lit(GRID_PLACES)) == place).cast("double"), F.lit(0.0)).alias(f"grid_{place}")


def podium_forecast(results: DataFrame, races: DataFrame, season: int) -> DataFrame:
    """result_id, race_id, driver_id and the probability of a podium for every result from ``season`` on.

    A logistic model of the grid place and of the driver's and the team's record. Only seasons
    before ``season`` count in the fit and in the records, so nothing that happens later changes
    a forecast. While they hold no podium or nothing else, every starter gets their share of
    podiums, or a half if they hold no result at all.
    """
    past = F.col("race_year") < season
    entries = (results.join(races.where("race_year IS NOT NULL").select("race_id", "race_year"), "race_id")
               .select("result_id", "race_id", "driver_id", "constructor_id", "grid",
                       F.least("race_year", F.lit(season)).alias("season"),
                       F.when(past, F.coalesce(F.col("position") <= 3, F.lit(False)).cast("double")).alias("podium")))
    share = entries.agg(F.avg("podium")).first()[0]
    later = entries.where(F.col("podium").isNull())
    columns = ("result_id", "race_id", "driver_id")
    if share in (None, 0.0, 1.0):
        return later.select(*columns, F.lit(0.5 if share is None else share).alias("probability"))
    known = entries
    for who in ("driver_id", "constructor_id"):
        known = known.join(_past_form(entries, who, share), [who, "season"], "left")
    average = F.lit(share / (1 - share))
    forms = [F.coalesce(f"{who}_form", F.log(average)).alias(f"{who}_form") for who in ("driver_id", "constructor_id")]
    places = [_grid_place(place) for place in range(GRID_PLACES + 1)]
    known = known.select(*columns, "podium", *forms, *places)
    known = stage(known, "podium_features")
    inputs = known.columns[4:]
    lessons = VectorAssembler(inputCols=inputs, outputCol="features").transform(known.where("podium IS NOT NULL"))
    model = LogisticRegression(labelCol="podium", regParam=1e-4, maxIter=FIT_STEPS).fit(lessons.select("podium", "features"))
    odds = F.lit(model.intercept)
    for name, weight in zip(inputs, model.coefficients):
        odds += F.col(name) * float(weight)
    # Sums over rows in another order differ in their last digits.
    return known.where("podium IS NULL").select(*columns, F.round(1 / (1 + F.exp(-odds)), 6).alias("probability"))
