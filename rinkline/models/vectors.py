"""Sparse Spark ML vectors for categories of any cardinality, which are indexed with a join and never collected."""

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkline.models import TARGET
from rinkline.operators.sequence import with_row_numbers
from rinkline.operators.skew import salted_lookup
from rinkline.sources.storage import stage


def build_category_index(df: DataFrame) -> DataFrame:
    """Assign a zero-based `index` to each distinct `feature` in the `categories` array column."""
    features_df = with_row_numbers(
        df.select(F.explode("categories").alias("feature")).distinct(), ["feature"]
    )
    return stage(
        features_df.selectExpr("feature", "int(position - 1) AS index"), "categories"
    )


def with_feature_vector(df: DataFrame, key: str, categories_df: DataFrame) -> DataFrame:
    """Add category `indexes` (null if unseen) and a `features` vector of `numbers` and one-hot encoded categories."""
    exploded_df = df.select(key, F.posexplode("categories").alias("slot", "feature"))
    indexes = F.sort_array(F.collect_list(F.struct("slot", "index")))["index"].alias(
        "indexes"
    )
    indexed_df = df.join(
        salted_lookup(exploded_df, categories_df, ["feature"], key)
        .groupBy(key)
        .agg(indexes),
        key,
    )
    active_indexes_sql = "sort_array(array_compact(indexes))"
    vector_sql = f"""struct(
        0Y AS type,
        size(numbers) + {categories_df.count()} AS size,
        concat(transform(numbers, (x, i) -> i), transform({active_indexes_sql}, i -> size(numbers) + i)) AS indices,
        concat(numbers, transform({active_indexes_sql}, i -> 1D)) AS values
    )"""
    # The struct matches Spark ML's sparse vector storage format, so it can be read back as a VectorUDT.
    files = stage(
        indexed_df.withColumn("features", F.expr(vector_sql)), "vectors"
    ).inputFiles()
    return df.sparkSession.read.schema(
        StructType([*indexed_df.schema]).add("features", VectorUDT())
    ).parquet(*files)


def fit_ridge(
    games: DataFrame, penalty: float, **solver_params
) -> LinearRegressionModel:
    """Fit on `features`, minimizing the sum of squared errors plus `penalty` times the sum of squared weights."""
    count, stddev = games.agg(F.count("*"), F.stddev_pop(TARGET)).first()
    # Spark ML averages the loss and divides the penalty by the target's standard deviation, so rescale to compensate.
    regression = LinearRegression(
        labelCol=TARGET,
        regParam=penalty * stddev / count,
        standardization=False,
        **solver_params,
    )
    return regression.fit(games)
