"""Linear trend forecasts of each P&L account's movement in the closing month."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tieout.functions.codes import is_result
from tieout.functions.dates import month_index
from tieout.operators.frames import sum_by
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint
from tieout.schemas import MONEY

_MIN_HISTORY_MONTHS = 6


def expected_movements(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Fit a linear trend per unit and P&L account, and return the latest month's forecast and actual movement."""
    return forecast_closing_month(Close(spark, data_dir, **options).package_movements)


def forecast_closing_month(packages: DataFrame) -> DataFrame:
    """Forecast the latest month per unit and P&L account by least squares on prior months; missing months are zero.

    Each series is a short array, so squared residuals are summed directly. Deriving them from sums of squares would
    cause catastrophic cancellation for large amounts that closely follow their trend.
    """
    monthly_totals = checkpoint(
        sum_by(packages, ["unit", "account", "period"], amount_lc=MONEY)
    )
    series = (
        monthly_totals.filter(is_result())
        .withColumn("closing", monthly_totals.agg(F.max("period")).scalar())
        .withColumn("ago", month_index("closing") - month_index("period"))
        .groupBy("unit", "account", col("closing").alias("period"))
        .agg(
            F.max("ago").alias("n_months"),
            expr("map_from_entries(collect_list((ago, amount_lc))) AS amounts"),
        )
        .filter(col("n_months") >= _MIN_HISTORY_MONTHS)
    )
    # Center x on the midpoint of the history, so that the intercept equals the mean.
    points_sql = "transform(sequence(1, n_months), ago -> (middle - ago AS x, double(coalesce(amounts[ago], 0)) AS y))"
    fitted = (
        series.withColumn("middle", (col("n_months") + 1) / 2)
        .withColumn("points", expr(points_sql))
        .selectExpr(
            "*",
            f"{_sum_over_points_sql('p.y')} / n_months AS mean",
            f"{_sum_over_points_sql('p.x * p.y')} / {_sum_over_points_sql('p.x * p.x')} AS slope",
        )
    )
    return fitted.selectExpr(
        "unit",
        "account",
        "period",
        "n_months",
        "slope",
        "mean + slope * middle AS expected_lc",
        f"sqrt({_sum_over_points_sql('pow(p.y - mean - slope * p.x, 2)')} / (n_months - 2)) AS residual_sd",
        "coalesce(amounts[0], 0) AS actual_lc",
    )


def _sum_over_points_sql(term: str) -> str:
    return f"aggregate(points, 0D, (so_far, p) -> so_far + {term})"
