"""What explains the error of the value estimates: models and tests on prepared sales.

The prepared sales are split into train, validate and test.  Everything is
learned from the training part: a linear model of logerror, correlations with
single measures, and clusters by location and size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators import cluster, features, regression, stats
from tabprep.operators.clean import FillModel
from tabprep.plans.property_sales import KEY, TARGET, PreparedSales, prepared_sales_table, sales_in_year, single_units
from tabprep.session import materialize
from tabprep.sources.tables import read_table

# Measures of a home that the model learns from; the county comes in as indicators.
MODEL_FEATURES = ("bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "taxamount")
COUNTY = "fips"
# Measures whose relation to logerror is reported; finished area is controlled for.
CORRELATED = (
    "bathroomcnt",
    "bedroomcnt",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "roomcnt",
    "unitcnt",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
)
AREA = "calculatedfinishedsquarefeet"
# Location and size, by which sales are clustered.
CLUSTERED = ("latitude", "longitude", AREA)
KMEANS_SEED = 123
# Measures by which sold and unsold homes are compared.
COMPARED = (*CORRELATED[:2], AREA, *CORRELATED[2:])


@dataclass
class LogerrorModel:
    """A fitted model with the steps that come before it, so it applies to any table of homes."""

    fills: FillModel
    counties: features.OneHotModel
    linear: regression.LinearModel

    def design(self, homes: DataFrame) -> DataFrame:
        """Fills gaps with the values learned in preparation and turns counties into indicators."""
        return self.counties.transform(self.fills.transform(homes))

    def predict(self, homes: DataFrame, key: str = KEY) -> DataFrame:
        """``key`` and ``predicted_logerror``; null where a measure is missing that has no fill value."""
        designed = self.design(homes.select(key, *MODEL_FEATURES, COUNTY))
        return designed.select(key, self.linear.predict(designed).alias("predicted_logerror"))


def fit_logerror_model(sales: PreparedSales) -> LogerrorModel:
    """Least squares on the training part: its measures and an indicator for each county but the lowest."""
    train = sales.parts()["train"]
    fills = FillModel({c: v for c, v in sales.fills.values.items() if c in MODEL_FEATURES})
    counties = features.fit_one_hot(train.X, COUNTY)
    names = [*MODEL_FEATURES, *counties.indicator_names(train.X.columns)]
    return LogerrorModel(fills, counties, regression.fit_least_squares(counties.transform(train.rows), names, TARGET))


def evaluate(sales: PreparedSales) -> DataFrame:
    """Error of the model on each part, beside that of predicting the training mean."""
    model = fit_logerror_model(sales)
    parts = {name: model.design(part.rows) for name, part in sales.parts().items()}
    return regression.errors_by_part(parts, TARGET, model.linear)


def segment_sales(train: DataFrame, k: int = 3) -> DataFrame:
    """Clusters sales by location and size and tests whether logerror differs between clusters.

    One row per sale: its cluster, that cluster's mean logerror and the test
    over all clusters.  Means and test are taken from the saved assignment that
    is returned, so they always describe it.
    """
    scaled = features.fit_standard(train, CLUSTERED).transform(train.select(KEY, TARGET, *CLUSTERED), suffix="_scaled")
    names = [f"{c}_scaled" for c in CLUSTERED]
    fitted = cluster.fit_kmeans(scaled, names, k, KEY, seed=KMEANS_SEED)
    assigned = materialize(fitted.transform(scaled).select(KEY, "cluster", TARGET))
    test = stats.compare_means(assigned, TARGET, "cluster").first()
    means = assigned.groupBy("cluster").agg(F.avg(TARGET).alias("cluster_mean_logerror"))
    # One row per cluster: bounded by k.
    return assigned.join(F.broadcast(means), "cluster").select(
        KEY,
        "cluster",
        "cluster_mean_logerror",
        F.lit(test["welch_f"]).cast("double").alias("welch_f"),
        F.lit(test["welch_p"]).cast("double").alias("welch_p"),
        F.lit(test["means_differ"]).alias("means_differ"),
    )


def sold_against_unsold(homes: DataFrame, sales: DataFrame) -> DataFrame:
    """Whether the homes that ``sales`` name are like the others, measure by measure."""
    sold = sales.select(KEY).distinct().withColumn("sold", F.lit(True))
    marked = homes.select(KEY, *COMPARED).join(sold, KEY, "left").withColumn("sold", F.col("sold").isNotNull())
    return stats.compare_distributions(marked, COMPARED, "sold").withColumnsRenamed({"n_true": "n_sold", "n_false": "n_unsold"})


def known_city_logerror(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """For each sale, what was known of its city's logerror when its day began.

    ``num_known`` and ``mean_known_logerror`` cover the other sales of the city that
    had been loaded before that day, so the feature never looks ahead.  Sales are
    first summed by city and day of loading.  Running totals are then a window over
    a city's days, not its sales, and a large city is no large group.
    """
    sales = sales.dropDuplicates(["id"]).join(properties.select(KEY, "regionidcity"), KEY, "left")
    placed = sales.select("id", KEY, "transactiondate", "regionidcity", TARGET, F.to_date("loaded_at").alias("loaded"))
    city = placed.where("regionidcity is not null")
    loads = city.where(f"{TARGET} is not null").groupBy("regionidcity", F.col("loaded").alias("day")).agg(F.count("*").alias("n"), F.sum(TARGET).alias("total"))
    asked = city.select("regionidcity", F.col("transactiondate").alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total")).distinct()
    days = loads.union(asked).groupBy("regionidcity", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    before = Window.partitionBy("regionidcity").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("regionidcity", F.col("day").alias("transactiondate"), *[F.sum(c).over(before).alias(c) for c in ("n", "total")])
    # A sale that was loaded before its own day is among the known ones.
    own = (F.col("loaded") < F.col("transactiondate")) & F.col(TARGET).isNotNull()
    num = F.coalesce(F.col("n") - own.cast("int"), F.lit(0)).cast("bigint")
    total = F.col("total") - F.when(own, F.col(TARGET)).otherwise(0.0)
    return placed.join(known, ["regionidcity", "transactiondate"], "left").select(
        "id", KEY, "transactiondate", "regionidcity", num.alias("num_known"), F.when(num > 0, total / num).alias("mean_known_logerror")
    )


# ------------------------------------------------------ jobs over a folder


def evaluate_logerror_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate(prepared_sales_table(spark, base_dir))


def score_properties_logerror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions for every single-unit home, sold or not."""
    model = fit_logerror_model(prepared_sales_table(spark, base_dir))
    return model.predict(single_units(read_table(spark, base_dir, "properties")))


def correlate_features_logerror(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.correlations(prepared_sales_table(spark, base_dir).train, CORRELATED, TARGET, control=AREA)


def compare_means_three_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.compare_means(prepared_sales_table(spark, base_dir).train, TARGET, COUNTY)


def segment_sales_logerror(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_sales(prepared_sales_table(spark, base_dir).train)


def compare_sold_unsold_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-unit homes sold in 2017 against all others."""
    homes = single_units(read_table(spark, base_dir, "properties"))
    return sold_against_unsold(homes, sales_in_year(read_table(spark, base_dir, "predictions"), 2017))


def city_logerror_before_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    return known_city_logerror(read_table(spark, base_dir, "predictions"), read_table(spark, base_dir, "properties"))
