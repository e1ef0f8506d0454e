"""Summary statistics that can be merged without rescanning the source rows.

A summary consists of the columns `value_count`, `mean_value`, `min_value`, `max_value` and `squares`
(the sum of squared deviations from the mean).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_aggregates(value: Column) -> list[Column]:
    """Return aggregate expressions that summarise a column's non-null values."""
    count = F.count(value)
    return [
        count.alias("value_count"),
        F.avg(value).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.var_pop(value) * count).alias("squares"),
    ]


def merge_moments() -> list[Column]:
    """Return aggregate expressions that merge the summaries of disjoint sets of rows."""
    count = F.col("value_count")
    mean = F.col("mean_value")
    pooled_mean = F.try_divide(F.sum(count * mean), F.sum(count))
    # Equivalent to sum(count * (mean - pooled_mean) ** 2), expressed with covariances to run in a single pass.
    between_group_ss = F.count(mean) * (
        F.covar_pop(count * mean, mean) - pooled_mean * F.covar_pop(count, mean)
    )
    return [
        F.sum(count).alias("value_count"),
        pooled_mean.alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("squares") + F.greatest(between_group_ss, F.lit(0.0))).alias("squares"),
    ]


def sample_stddev() -> Column:
    """Return a summary's sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    count = F.col("value_count")
    stddev = F.when(
        F.col("min_value") < F.col("max_value"), F.sqrt(F.col("squares") / (count - 1))
    )
    return stddev.when(count > 1, 0.0)
