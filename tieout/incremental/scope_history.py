"""Type 2 slowly changing dimension (SCD2) of each unit's scope, consolidation method, percentages and currency."""

from __future__ import annotations

from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    lag,
    least,
    lit,
    nullif,
    struct,
)

from tieout.functions.amounts import coalesce_zero
from tieout.operators.periods import previous_month
from tieout.plans.close import Close, CloseOptions
from tieout.schemas import PERCENTAGES, schema_of
from tieout.sources.store import TableChange, VersionedStore, TableSpec

_TRACKED_COLUMNS = ("conso_method", *PERCENTAGES, "scope", "currency")
_VERSIONS_SCHEMA = schema_of(
    "unit", "valid_from", "valid_to", "version_no", *_TRACKED_COLUMNS, "last_period"
)


class ScopeHistory:
    """SCD2 table with one row per unit and span of consecutive months with identical attributes.

    ``valid_to`` is null for current versions. The table is partitioned by each version's last month, so a merge
    rewrites only the versions it could extend.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.store = VersionedStore(
            spark, folder, versions=TableSpec(_VERSIONS_SCHEMA, "last_period")
        )

    def read(self) -> DataFrame:
        """Return all current and historical versions."""
        return self.store.read("versions").drop("last_period")

    @property
    def latest_period(self) -> date | None:
        """The latest merged month, or None if the history is empty."""
        return max(
            map(date.fromisoformat, self.store.partitions("versions")), default=None
        )

    def merge(self, scopes: DataFrame) -> None:
        """Merge monthly snapshots of the unit dimension, overwriting the history from their first month onward.

        Extends the versions of unchanged units, closes those of changed or removed units, and inserts new versions.
        """
        start_period, end_period = scopes.agg(F.min("period"), F.max("period")).first()
        if start_period is None:
            return
        latest_period = self.latest_period or end_period
        if end_period < latest_period:
            raise ValueError(
                f"The history runs to {latest_period}; a merge must reach at least that far, not end in {end_period}."
            )
        partitions = self.store.partitions("versions")
        affected_partitions = [
            period
            for period in partitions
            if period >= str(min(previous_month(start_period), latest_period))
        ]

        span_columns = ["unit", "valid_from", "last_period", *_TRACKED_COLUMNS]
        prior_versions = self.store.read("versions", affected_partitions).filter(
            col("valid_from") < start_period
        )
        truncated_versions = prior_versions.withColumn(
            "last_period", least("last_period", lit(previous_month(start_period)))
        )
        monthly_spans = scopes.withColumns(
            dict.fromkeys(("valid_from", "last_period"), col("period"))
        )
        closed_version_counts = (
            self.store.read("versions", set(partitions) - set(affected_partitions))
            .groupBy("unit")
            .count()
        )
        versions = (
            _merge_adjacent_spans(
                truncated_versions.select(*span_columns).unionByName(
                    monthly_spans.select(*span_columns)
                )
            )
            .join(closed_version_counts, "unit", "left")
            .withColumn("version_no", col("version_no") + coalesce_zero("count"))
            .withColumn("valid_to", nullif("last_period", lit(end_period)))
        )
        self.store.commit(versions=TableChange(versions, replacing=affected_partitions))

    def catch_up(self, scopes: DataFrame) -> None:
        """Backfill any months not yet merged, then merge the latest month of the dimension."""
        latest_period = scopes.agg(F.max("period")).first()[0]
        period = col("period")
        high_watermark = self.latest_period
        new_scopes = (
            scopes if high_watermark is None else scopes.filter(period > high_watermark)
        )
        self.merge(new_scopes.filter(period < latest_period))
        self.merge(scopes.filter(period == latest_period))


def update_scope_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Update the stored unit history through the latest scope file and return it."""
    history = ScopeHistory(spark, out_dir)
    history.catch_up(Close(spark, data_dir, **options).scopes.rows)
    return history.read()


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent spans with identical attributes into numbered versions. A unit's spans must not overlap."""
    unit_window = Window.partitionBy("unit").orderBy("valid_from")
    is_adjacent = (
        lag("last_period").over(unit_window).eqNullSafe(add_months("valid_from", -1))
    )
    is_unchanged = (
        lag(struct(*_TRACKED_COLUMNS))
        .over(unit_window)
        .eqNullSafe(struct(*_TRACKED_COLUMNS))
    )
    return (
        spans.withColumn("starts", ~(is_adjacent & is_unchanged))
        .withColumn("version_no", count_if("starts").over(unit_window))
        .groupBy("unit", "version_no", *_TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_period").alias("last_period"),
        )
    )
