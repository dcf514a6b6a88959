"""Validate lookup tables and join them to fact tables, choosing the join strategy by size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    map_from_entries,
    map_values,
    month,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from tieout.functions import as_column
from tieout.runtime import checkpoint_with_aggregate

BROADCAST_LIMIT_SETTING = "spark.tieout.lookup.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
# Each month has an index into its year's versions (1 to 12, or 0 for none). All twelve are bit-packed into one long.
_BITS_PER_INDEX = 4

# Each join key gets at least this many salt buckets. The salt hashes whichever of these columns the facts have.
_NUM_SALT_BUCKETS = 8
_SALT_COLUMNS = ("line_id", "document_number", "account", "amount_lc")


def deduplicate_dropping_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key. Keys with conflicting rows are dropped rather than resolved arbitrarily."""
    values = struct(*(name for name in df.columns if name not in keys))
    min_max = df.groupBy(*keys).agg(
        F.min(values).alias("lowest"), F.max(values).alias("highest")
    )
    return min_max.filter("lowest = highest").select(*keys, "lowest.*")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with multiple rows. ``rejected`` flags those that ``deduplicate_dropping_conflicts`` drops."""
    versions = df.groupBy(*df.columns).count()
    counts = versions.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_versions")
    )
    return counts.filter("n_rows > 1").withColumn("rejected", col("n_versions") > 1)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, materialised and sized before it is joined to any facts.

    Knowing the size up front avoids the fact-side shuffle that Spark would start while waiting for runtime statistics.
    If the columns a join needs fit within ``spark.tieout.lookup.maxBroadcastBytes``, they are broadcast. Otherwise a
    salted shuffle join is used, which splits hot keys and still lets adaptive query execution split them further.
    If each task's share of the table fits within that limit, it is a shuffle hash join, so the facts are not sorted.
    """

    rows: DataFrame
    column_bytes: Mapping[str, int]
    limit: int
    hot_salts: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Checkpoint ``table`` and estimate the size of each column in the same pass."""
        size_exprs = []
        for name, dtype in table.dtypes:
            length_expr = (
                f"coalesce(octet_length(string(`{name}`)), 0)"
                if dtype.startswith(_VARIABLE_WIDTH_TYPES)
                else "0"
            )
            size_exprs.append(f"coalesce(sum({_BYTES_PER_FIELD}L + {length_expr}), 0)")
        rows, sizes = checkpoint_with_aggregate(
            table, expr(f"array({', '.join(size_exprs)})")
        )
        limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
            )
        )
        return cls(rows, dict(zip(table.columns, sizes)), limit)

    def fits(self, columns: Iterable[str], fraction: float = 1) -> bool:
        """Return whether these columns, or a ``fraction`` of their rows, fit within the size limit.

        Per-row overhead is estimated as one extra field.
        """
        size = sum(self.column_bytes[name] for name in columns) + min(
            self.column_bytes.values()
        )
        return size * fraction <= self.limit

    @property
    def fits_broadcast(self) -> bool:
        """Whether the whole table is small enough to broadcast."""
        return self.fits(self.column_bytes)

    def reshape(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return a filtered or aggregated lookup. ``transform`` must not add rows, as the size is not re-estimated."""
        rows = transform(self.rows)
        return Lookup(
            rows, dict.fromkeys(rows.columns, 0), 0 if self.fits_broadcast else -1
        )

    def salted_for(self, key: str, fact_keys: DataFrame) -> Lookup:
        """Return a copy that gives each hot value of ``key`` salt buckets in proportion to its share of the facts.

        ``fact_keys`` is the fact table's column for that key. Only values that need more than the default number of
        buckets are collected to the driver, and there are fewer of those than shuffle partitions.
        """
        counts, total_rows = checkpoint_with_aggregate(
            fact_keys.toDF("value").groupBy("value").count(), F.sum("count")
        )
        num_partitions = int(
            fact_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt_counts = counts.dropna().select(
            "value",
            ceil(col("count") * (num_partitions / (total_rows or 1))).alias("salts"),
        )
        hot_entries = [
            lit(x)
            for row in salt_counts.filter(col("salts") > _NUM_SALT_BUCKETS).collect()
            for x in row
        ]
        return Lookup(
            self.rows,
            self.column_bytes,
            self.limit,
            {key: create_map(*hot_entries)} if hot_entries else {},
        )

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str] | Mapping[str, Column | str],
        *columns: str,
        **aliases: str,
    ) -> DataFrame:
        """Left join lookup columns onto ``facts``, replacing columns of the same name. Unmatched rows get nulls.

        ``on`` lists the lookup's join keys, or maps each to a column or expression of ``facts``. ``aliases`` maps
        output names to lookup columns.
        """
        on = on if isinstance(on, Mapping) else {name: name for name in on}
        selected = {name: name for name in columns} | aliases
        join_keys = {f"_key_{name}": as_column(value) for name, value in on.items()}
        # Prefix the lookup's columns until after the join, so that key expressions resolve only against the facts.
        table = self.rows.selectExpr(
            *(f"`{name}` AS `_key_{name}`" for name in on),
            *(f"`{old}` AS `_new_{new}`" for new, old in selected.items()),
        )
        if self.fits({*on, *selected.values()}):
            table = broadcast(table)
        else:
            # The salt is deterministic, so a retried task sends each row to the same partition.
            salt_cols = [
                name for name in facts.columns if name in _SALT_COLUMNS
            ] or facts.columns
            # Rows with a null join key never match, so they can be spread across all partitions.
            can_match = reduce(and_, map(isnotnull, join_keys.values()))
            num_salts = self._salts({name: f"_key_{name}" for name in on})
            join_keys["_salt"] = when(
                can_match, pmod(F.hash(*salt_cols), self._salts(on))
            ).otherwise(F.hash(*salt_cols))
            table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
            fraction = _NUM_SALT_BUCKETS / int(
                facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            table = table.hint(
                "shuffle_hash"
                if self.fits({*on, *selected.values()}, fraction)
                else "merge"
            )
        joined = facts.join(
            table, [value == col(name) for name, value in join_keys.items()], "left"
        ).drop(*join_keys, *selected)
        return joined.withColumnsRenamed({f"_new_{name}": name for name in selected})

    def matching(
        self, facts: DataFrame, on: Sequence[str] | Mapping[str, Column | str]
    ) -> DataFrame:
        """Return the fact rows whose join key exists in the lookup, like a left semi join."""
        return (
            self.attach(facts, on, _match=next(iter(on)))
            .filter("_match IS NOT NULL")
            .drop("_match")
        )

    def _salts(self, join_keys: Mapping[str, Column | str]) -> Column:
        hot_salt_counts = (
            try_element_at(salt_map, join_keys[name])
            for name, salt_map in self.hot_salts.items()
        )
        return coalesce(*hot_salt_counts, lit(_NUM_SALT_BUCKETS))


class MonthlyLookup(Lookup):
    """A lookup of slowly changing values, keyed by ``unit`` and ``period``.

    If the monthly rows are too large to broadcast, they are compacted to one row per unit and year, which stores each
    distinct version once along with the months it applies to. This is several times smaller and often fits. If it
    does not, the columns are split across several such tables, each within the broadcast limit.
    """

    @property
    def shuffles_facts(self) -> bool:
        """Whether attaching all columns requires a shuffle."""
        return not (
            self.fits_broadcast
            or all(part.fits_broadcast for part in self._yearly.values())
        )

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str] | Mapping[str, Column | str],
        *columns: str,
        **aliases: str,
    ) -> DataFrame:
        selected = {name: name for name in columns} | aliases
        if self.fits({*on, *selected.values()}) or not (
            parts := self._broadcast_parts(set(selected.values()))
        ):
            return super().attach(facts, on, **selected)
        unit, period = (
            on[name] if isinstance(on, Mapping) else name for name in ("unit", "period")
        )
        index = call_function(
            "shiftright", col("_picks"), month(period) * _BITS_PER_INDEX
        ) % (1 << _BITS_PER_INDEX)
        version = get("_versions", index.cast("int") - 1)
        for names, part in parts.items():
            joined = part.attach(
                facts,
                {"unit": unit, "year": year(period)},
                _versions="versions",
                _picks="picks",
            )
            extracted_cols = {
                f"_found_{new}": version[old]
                for new, old in selected.items()
                if old in names
            }
            facts = joined.withColumns(extracted_cols).drop("_versions", "_picks")
        attached = facts.withColumns({name: col(f"_found_{name}") for name in selected})
        return attached.drop(*(f"_found_{name}" for name in selected))

    def _broadcast_parts(self, columns: set[str]) -> dict[tuple[str, ...], Lookup]:
        """Return the compacted tables that hold ``columns``, or an empty dict if any is too large to broadcast.

        Tables that hold only other columns are ignored.
        """
        parts = {
            names: part
            for names, part in self._yearly.items()
            if part.fits_broadcast and columns & set(names)
        }
        return parts if columns <= set().union(*parts) else {}

    @cached_property
    def _yearly(self) -> dict[tuple[str, ...], Lookup]:
        return self._folded(
            tuple(name for name in self.rows.columns if name not in ("unit", "period"))
        )

    def _folded(self, names: tuple[str, ...]) -> dict[tuple[str, ...], Lookup]:
        """Compact the named columns to one row per unit and year, returning tables keyed by the columns they hold.

        If a table is too large to broadcast, its columns are split in half recursively, as long as that can help.
        """
        by_month = map_from_entries(
            collect_list(struct(month("period"), struct(*names)))
        ).alias("by_month")
        yearly = self.rows.groupBy("unit", year("period").alias("year")).agg(by_month)
        shifted_index = (
            f"shiftleft(array_position(versions, by_month[m]), m * {_BITS_PER_INDEX})"
        )
        packed_indices = f"aggregate(map_keys(by_month), 0L, (others, m) -> others + {shifted_index}) AS picks"
        compacted = yearly.withColumn(
            "versions", array_distinct(map_values("by_month"))
        )
        lookup = Lookup.of(
            compacted.selectExpr("unit", "year", "versions", packed_indices)
        )
        if (
            lookup.fits_broadcast
            or len(names) == 1
            or not lookup.fits(["unit", "year", "picks"])
        ):
            return {names: lookup}
        return self._folded(names[: len(names) // 2]) | self._folded(
            names[len(names) // 2 :]
        )
