"""Operations on monthly periods. Each year is processed independently, up to its cut-off (last reported month)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lead,
    lit,
    month,
    sequence,
)

from tieout.functions.amounts import total
from tieout.runtime import checkpoint_with_aggregate
from tieout.schemas import MONEY


class Cutoffs:
    """The last reported month of each year.

    There is only one value per year, so cut-offs are inlined into query plans as literals instead of being joined.
    """

    def __init__(self, periods: Iterable[date | str]) -> None:
        self.by_year = {int(period[:4]): period for period in sorted(map(str, periods))}

    @classmethod
    def of(cls, df: DataFrame) -> Cutoffs:
        """Build cut-offs from the latest ``period`` of each year in ``df``."""
        return cls(df.agg(_distinct_periods(col("period"))).first()[0])

    def through(self, last_month: date | None) -> Cutoffs:
        """Return the cut-offs as of ``last_month``, which becomes its year's cut-off whichever months have data."""
        if last_month is None:
            return self
        return Cutoffs(
            [
                last_month,
                *(
                    period
                    for year, period in self.by_year.items()
                    if year < last_month.year
                ),
            ]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``cutoff`` column, dropping rows after their year's cut-off and rows in years without one."""
        cases = "".join(
            f"WHEN {year} THEN DATE '{period}' "
            for year, period in self.by_year.items()
        )
        cutoff = f"CASE year(period) {cases}END" if cases else "date(NULL)"
        return df.withColumn("cutoff", expr(cutoff)).filter("period <= cutoff")


def checkpoint_with_cutoffs(
    df: DataFrame, period: Column | None = None
) -> tuple[DataFrame, Cutoffs]:
    """Checkpoint ``df`` and compute its cut-offs in the same pass. ``period`` overrides the default period column."""
    checkpointed, periods = checkpoint_with_aggregate(
        df, _distinct_periods(col("period") if period is None else period)
    )
    return checkpointed, Cutoffs(periods)


def previous_month(period: date) -> date:
    """Return the period before ``period``."""
    return (period - timedelta(days=1)).replace(day=1)


def filter_through_month(df: DataFrame, last_month: date | None) -> DataFrame:
    """Keep the rows up to and including ``last_month``, or all rows if it is ``None``."""
    return df if last_month is None else df.filter(col("period") <= lit(last_month))


def filter_and_pad_to_month(df: DataFrame, last_month: date | None) -> DataFrame:
    """Apply ``filter_through_month`` and append a null-padded row for ``last_month``, so that it is always present."""
    if last_month is None:
        return df
    padding_row = df.sparkSession.range(1).select(lit(last_month).alias("period"))
    return filter_through_month(df, last_month).unionByName(
        padding_row, allowMissingColumns=True
    )


def year_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and fiscal year, ordered by period.

    Over monthly totals, each partition has at most twelve rows.
    """
    return Window.partitionBy(*keys, "fiscal_year").orderBy("period")


def explode_months_until(
    df: DataFrame, last_period: Column | str, output_col: str
) -> DataFrame:
    """Explode each row into one per month from its ``period`` to ``last_period``, which must be in the same year.

    The generated month is stored in ``output_col``.
    """
    exploded = df.withColumn(
        "_ahead", explode(sequence(lit(0), month(last_period) - month("period")))
    )
    return exploded.withColumn(output_col, add_months("period", "_ahead")).drop(
        "_ahead"
    )


def fill_missing_months(
    monthly: DataFrame, keys: Sequence[str], cutoffs: Cutoffs
) -> DataFrame:
    """Fill gaps so that each key has a row for every month from its first period of the year to the cut-off.

    ``monthly`` has one row per key and period; its other columns are movements, which are zero in the added rows.
    The result also has ``fiscal_year``, and is already partitioned for ``year_window(*keys)``.
    """
    movement_cols = [name for name in monthly.columns if name not in (*keys, "period")]
    rows = cutoffs.apply(monthly).withColumn("fiscal_year", F.year("period"))
    fill_until = coalesce(
        add_months(lead("period").over(year_window(*keys)), -1), "cutoff"
    )
    return explode_months_until(
        rows.withColumn("until", fill_until), "until", "month"
    ).selectExpr(
        *keys,
        "fiscal_year",
        *(f"if(month = period, {name}, 0) AS {name}" for name in movement_cols),
        "month AS period",
    )


def ytd_to_monthly(
    ytd: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    cutoffs: Cutoffs | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Convert year-to-date amounts to monthly movements: one row per key and period, up to each year's cut-off.

    Each amount is added in its own month and subtracted in the next month of the same year. Unlike ``lag``, this also
    reverses keys that are no longer reported, and it needs only one partially aggregated shuffle and no sort. The
    input may contain duplicate keys.

    The cut-offs default to the latest month of each year in ``ytd``; pass ``cutoffs`` if ``ytd`` is only a subset of
    the data. In either case, ``last_month`` overrides the cut-off of its own year.
    """
    exploded = ytd.selectExpr(
        *keys,
        "period",
        amount_col,
        "explode(if(month(period) = 12, array(0), array(0, 1))) AS ahead",
    )
    monthly = exploded.groupBy(
        *keys, add_months("period", "ahead").alias("period")
    ).agg(
        total(expr(f"if(ahead = 0, {amount_col}, -{amount_col})"))
        .cast(MONEY)
        .alias(amount_col),
        F.min("ahead").alias("ahead"),
    )
    if cutoffs is None:
        monthly, cutoffs = checkpoint_with_cutoffs(
            monthly, expr("if(ahead = 0, period, NULL)")
        )
    return (
        cutoffs.through(last_month).apply(monthly).select(*keys, "period", amount_col)
    )


def _distinct_periods(period: Column) -> Column:
    return collect_set(period).cast("array<string>")
