"""How the results of a close follow from its inputs.

::

    export_lines  -> normalize_exports -> monthly_group_figures ------+
    package_lines -> monthly_packages --+                             +-> revalued_ledger -> lite_ledger
    journal_lines -> mapped_journals ---+-> unit_ledger -> translated +
"""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from threading import Lock
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from tieout import chart
from tieout.functions.codes import matches_code
from tieout.operators import (
    accounts,
    currency,
    exports,
    journals,
    ledger,
    packages,
    reconcile,
    revaluation,
    scopes,
)
from tieout.operators.frames import rebalance_by_month
from tieout.operators.lookup import Lookup, MonthlyLookup
from tieout.operators.periods import (
    Cutoffs,
    checkpoint_with_cutoffs,
    filter_through_month,
)
from tieout.rules import DEFAULT_RULES, Rules
from tieout.runtime import checkpoint, columnar_checkpoint, run_concurrently
from tieout.schemas import LEDGER_KEY, POSTING_ATTRIBUTES
from tieout.sources.sinks import Output
from tieout.sources.tables import fingerprint_inputs, read_input

log = logging.getLogger(__name__)

_EXPORT_INPUTS = ("export_lines", "converted_lines")
_UNIT_INPUTS = ("scope_lines", "extra_units", "company_currencies", "scope_aliases")
_JOURNAL_INPUTS = ("journal_lines", "account_map", *_UNIT_INPUTS)
_ALL_INPUTS = (*_EXPORT_INPUTS, *_JOURNAL_INPUTS, "package_lines", "fx_rates")
# The tables that follow from only some of the inputs.
_INPUTS_BY_TABLE = {
    "normalize_exports": _EXPORT_INPUTS,
    "monthly_group_figures": _EXPORT_INPUTS,
    "monthly_packages": ("package_lines", *_UNIT_INPUTS),
    "mapped_journals": _JOURNAL_INPUTS,
    "unit_ledger": ("package_lines", *_JOURNAL_INPUTS),
}

# Results that are cheaper forms of a table. Where that table is published, it serves in their place.
_PUBLISHED_TABLE_BY_RESULT = {
    "export_amounts": "normalize_exports",
    "package_movements": "monthly_packages",
    "classified_journals": "mapped_journals",
    "scoped_journals": "mapped_journals",
    "postings": "mapped_journals",
    "posted_ledger": "unit_ledger",
}


class CloseOptions(TypedDict, total=False):
    """The keyword arguments that jobs pass on to ``Close``."""

    rules: Rules
    last_month: date | None
    stages_dir: str | None


def _result(build: Callable) -> property:
    """A property that reads its published table or else is built once, however many threads ask for it."""
    name = build.__name__

    def get(close: Close):
        table = close._published.get(_PUBLISHED_TABLE_BY_RESULT.get(name, name))
        if table is not None:
            return table
        with close._locks[name]:
            if name not in close._built:
                close._built[name] = build(close)
            return close._built[name]

    return property(get, doc=build.__doc__)


class Close:
    """One close over an input folder. Each result is built when first asked for and reads only the inputs it needs.

    Lookups and monthly sums are small beside the lines and feed many branches, so asking for them runs Spark jobs
    and checkpoints the result. Lines stay lazy: each branch scans just the columns it uses.

    With ``last_month``, it is the close as of that month: nothing dated later plays a part, account maps included,
    and that month ends its year even if it lacks a file. With ``stages_dir``, the output folder of an earlier job,
    the tables found there are read instead of being worked out again, provided that they were made from the same
    input files, rules and last month. In place of a folder, ``source`` may give the input tables by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Mapping[str, DataFrame],
        *,
        rules: Rules = DEFAULT_RULES,
        last_month: date | None = None,
        stages_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.last_month = last_month and last_month.replace(day=1)
        self._source = source
        self._years: Collection[int] | None = None
        self._published: dict[str, DataFrame] = {}
        self._built: dict[str, object] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)
        if stages_dir:
            earlier = Output(spark, stages_dir)
            for name in earlier.complete_tables():
                if not self.adopt(name, earlier):
                    log.warning(
                        "Not using %s: it was made from other inputs, rules or months",
                        earlier.path(name),
                    )

    def of_years(self, years: Collection[int]) -> Close:
        """The part of this close that lies in some years. Years never mix, so the others need not be worked out."""
        part = Close(
            self.spark, self._source, rules=self.rules, last_month=self.last_month
        )
        part._years = sorted(years)
        part._published = {
            name: part._due(table) for name, table in self._published.items()
        }
        lookups = ("scopes", "account_map", "rates")
        part._built = dict(zip(lookups, self.build(*lookups)))
        return part

    def input(self, name: str) -> DataFrame:
        """An input table."""
        table = (
            read_input(self.spark, self._source, name)
            if isinstance(self._source, str)
            else self._source[name]
        )
        if self._years is not None and name in ("export_lines", "package_lines"):
            # Their paths date these lines, so the scan itself can skip other years.
            return table.filter(
                matches_code(
                    "file_path", prefixes=[f"{year:04d}/" for year in self._years]
                )
            )
        return table

    def inputs(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Several input tables by name."""
        return {name: self.input(name) for name in names}

    def delivered_files(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """The ``file_path`` of each line of some input tables. The exports include those that came converted."""
        paths = {name: self.input(name).select("file_path") for name in names}
        if "export_lines" in paths:
            paths["export_lines"] = paths["export_lines"].union(
                self.input("converted_lines").select("file_path")
            )
        return paths

    def build(self, *names: str) -> list:
        """The named results, built side by side."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def publish(self, name: str, out: Output) -> DataFrame:
        """Work a table out and write it. Whatever is built afterwards reads the written table."""
        self._published.pop(name, None)
        # The inputs are listed before they are read, so one that changes meanwhile makes the table count as stale.
        is_traceable = self._input_listing is not None
        self._published[name], provenance = run_concurrently(
            self.spark,
            lambda: out.publish(
                name, getattr(self, name), shuffled=self._shuffles_lines(name)
            ),
            lambda: self.provenance(name),
        )
        if is_traceable:
            out.record_provenance(name, provenance)
        return self._published[name]

    def adopt(self, name: str, out: Output) -> bool:
        """Take a table from an earlier job's folder if it is what this close would make, and say whether it is."""
        found = out.provenance(name)
        if is_current := found is not None and found == self.provenance(name):
            self._published[name] = out.read(name)
        return is_current

    def provenance(self, name: str) -> str | None:
        """A digest of the input files, rules and last month that a result follows from; None if files do not tell."""
        if self._input_listing is None:
            return None
        inputs = [
            self._input_signatures[table]
            for table in _INPUTS_BY_TABLE.get(name, _ALL_INPUTS)
        ]
        return hashlib.sha256(
            repr((inputs, self.rules, self.last_month)).encode()
        ).hexdigest()

    @_result
    def _input_listing(self) -> DataFrame | None:
        is_whole_folder = isinstance(self._source, str) and self._years is None
        return (
            fingerprint_inputs(self.spark, self._source, _ALL_INPUTS)
            if is_whole_folder
            else None
        )

    @_result
    def _input_signatures(self) -> dict[str, int | None]:
        return self._input_listing.collect()[0].asDict()

    def is_published(self, name: str) -> bool:
        """Whether a table is read from files rather than worked out."""
        return name in self._published

    # Lookups

    @_result
    def scopes(self) -> MonthlyLookup:
        """Each unit's attributes by month."""
        tables = self.inputs(_UNIT_INPUTS)
        return MonthlyLookup.of(
            scopes.complete_scopes(
                **tables, rules=self.rules, last_month=self.last_month
            )
        )

    @_result
    def account_map(self) -> Lookup:
        """The group account of each G/L account by year."""
        return Lookup.of(
            accounts.current_account_map(self.input("account_map"), self.last_month)
        )

    @_result
    def rates(self) -> Lookup:
        """Closing, average and opening rates by currency and month."""
        return Lookup.of(currency.prepare_rates(self.input("fx_rates"), self.rules))

    # Consolidation exports

    @_result
    def export_lines(self) -> DataFrame:
        """The readable export lines, typed, with flows and signs as reported."""
        return self._due(exports.parse_export_lines(self.input("export_lines")))

    @_result
    def converted_lines(self) -> DataFrame:
        """The figures of exports that were delivered in converted form, which are never normalised again."""
        return self._due(self.input("converted_lines"))

    @_result
    def normalize_exports(self) -> DataFrame:
        """Signed year-to-date figures with third parties recomputed."""
        figures = exports.normalize_exports(self.export_lines, self.rules)
        return figures.unionByName(self.converted_lines.drop("file_path"))

    @_result
    def export_amounts(self) -> DataFrame:
        """Rows that sum to the normalised exports per key."""
        return exports.normalize_export_rows(self.export_lines, self.rules).unionByName(
            self.converted_lines.drop("scenario")
        )

    @_result
    def monthly_group_figures(self) -> DataFrame:
        """Monthly EUR movements of the sub-groups and the bridge."""
        return exports.monthly_group_figures(
            self.export_amounts, self.rules, last_month=self.last_month
        )

    @_result
    def group_figures_with_currency(self) -> DataFrame:
        """The monthly group figures with their unit's currency."""
        return scopes.attach_currency(*self.build("monthly_group_figures", "scopes"))

    @_result
    def group_figures_local(self) -> DataFrame:
        """The monthly group figures, also in their unit's currency."""
        return currency.localize_by_flow(
            currency.attach_rates(*self.build("group_figures_with_currency", "rates"))
        )

    # Unit packages

    @_result
    def clean_packages(self) -> DataFrame:
        """Signed year-to-date package amounts with third parties recomputed."""
        return self._due(
            packages.clean_packages(self.input("package_lines"), self.rules)
        )

    @_result
    def package_movements(self) -> DataFrame:
        """The monthly packages without their scope."""
        return packages.monthly_movements(self.clean_packages, self.last_month)

    @_result
    def monthly_packages(self) -> DataFrame:
        """Monthly local-currency movements of the packages."""
        return packages.monthly_packages(
            *self.build("package_movements", "scopes"), self.rules
        )

    # Journals

    @_result
    def journal_lines(self) -> DataFrame:
        """The readable journal lines, typed."""
        raw = self.input("journal_lines")
        candidates = (
            raw
            if self._years is None
            else journals.prefilter_by_years(raw, self._years)
        )
        return self._due(journals.conform_journals(candidates))

    @_result
    def classified_journals(self) -> DataFrame:
        """The mapped journals without anything from the unit dimension."""
        return journals.classify_journals(
            *self.build("journal_lines", "account_map"), self.rules
        )

    @_result
    def _scopes_for_lines(self) -> Lookup:
        """The unit dimension. If the lines must be shuffled to meet it, they are first counted by unit."""
        if not self.scopes.shuffles_facts:
            return self.scopes
        return self.scopes.salted_for(
            "unit", self.input("journal_lines").select("company_code")
        )

    @_result
    def scoped_journals(self) -> DataFrame:
        """The mapped journals without the partner's method, which costs a join and which no ledger shows."""
        return scopes.attach_unit_attributes(
            *self.build("classified_journals", "_scopes_for_lines"), self.rules
        )

    @_result
    def mapped_journals(self) -> DataFrame:
        """The journal lines in the group's dimensions."""
        return scopes.attach_partner_method(
            self.scoped_journals, self._scopes_for_lines
        )

    @_result
    def postings(self) -> DataFrame:
        """The mapped journals without their document detail, parsed once for results that read them several times."""
        columns = ("line_id", *LEDGER_KEY, "amount_lc", "currency", *POSTING_ATTRIBUTES)
        return columnar_checkpoint(self.scoped_journals.select(*columns))

    @_result
    def journal_amounts(self) -> DataFrame:
        """Rows that sum to the journals per key of the packages."""
        if "postings" in self._built:
            return self.postings
        return checkpoint(reconcile.journal_totals(self.classified_journals))

    # Ledgers

    @_result
    def _differences_and_cutoffs(self) -> tuple[DataFrame, Cutoffs]:
        if self.is_published("unit_ledger"):
            gaps = self.unit_ledger.filter(col("source") == chart.PACKAGE_GAP_SOURCE)
            return gaps.select(*LEDGER_KEY, "amount_lc", "currency"), Cutoffs.of(gaps)
        sides = self.build("package_movements", "journal_amounts", "scopes")
        return checkpoint_with_cutoffs(
            rebalance_by_month(reconcile.package_differences(*sides, self.rules))
        )

    @property
    def package_differences(self) -> DataFrame:
        """The unit ledger's difference rows, with their currency."""
        return self._differences_and_cutoffs[0]

    @property
    def ledger_cutoffs(self) -> Cutoffs:
        """The unit ledger's last months. Every key has a difference row, so those rows tell them."""
        return self._differences_and_cutoffs[1].through(self.last_month)

    @_result
    def unit_ledger(self) -> DataFrame:
        """Journal lines and package differences, in local currency."""
        return ledger.unit_ledger(
            *self.build("scoped_journals", "package_differences"), self.rules
        )

    @_result
    def posted_ledger(self) -> DataFrame:
        """The unit ledger without its document detail, and cheap to read again."""
        postings, _ = self.build("postings", "package_movements")
        return ledger.unit_ledger(postings, self.package_differences, self.rules)

    @_result
    def rated_ledger(self) -> DataFrame:
        """The unit ledger with the three rates of each row's month."""
        return currency.attach_rates(*self.build("unit_ledger", "rates"))

    @_result
    def translated_ledger(self) -> DataFrame:
        """The unit ledger in EUR, at the rate that suits each account."""
        return currency.translate_by_account(self.rated_ledger)

    @_result
    def revaluations(self) -> DataFrame:
        """The later changes in the unit ledger's EUR value, by document."""
        return revaluation.fx_revaluation(
            *self.build("posted_ledger", "rates"), self.ledger_cutoffs
        )

    @_result
    def consolidation_differences(self) -> DataFrame:
        """What the group figures hold beyond the translated and revalued unit ledger."""
        figures, posted, rates = self.build(
            "group_figures_with_currency", "posted_ledger", "rates"
        )
        booked = revaluation.booked_amounts(posted, rates, self.ledger_cutoffs)
        return reconcile.consolidation_differences(figures, booked, self.ledger_cutoffs)

    @_result
    def revalued_ledger(self) -> DataFrame:
        """The full EUR ledger that adds up to the group figures."""
        parts = self.build(
            "translated_ledger", "revaluations", "consolidation_differences"
        )
        return ledger.revalued_ledger(*parts, self.rules)

    @_result
    def flow_translated_ledger(self) -> DataFrame:
        """The ledger that adds up to the group figures in both currencies, without revaluation."""
        rated, figures = self.build("rated_ledger", "group_figures_local")
        return ledger.flow_translated_ledger(currency.translate_by_flow(rated), figures)

    @_result
    def lite_ledger(self) -> DataFrame:
        """The revalued ledger without document detail."""
        return ledger.lite_ledger(self.eur_rows())

    def eur_rows(
        self,
        of_accounts: Column | None = None,
        months: Sequence[int] = revaluation.ALL_MONTHS,
    ) -> DataFrame:
        """Rows that sum to the lite ledger, for those who sum them anyway.

        They can be limited to mapped accounts that meet a condition and to some months of the year. The rest is then
        not worked out at all.
        """
        wanted = lit(True) if of_accounts is None else of_accounts
        in_months = (
            lit(True)
            if months == revaluation.ALL_MONTHS
            else month("period").isin(*months)
        )
        for table in ("lite_ledger", "revalued_ledger"):
            if self.is_published(table):
                return self._published[table].filter(wanted & in_months)

        figures, posted, rates = self.build(
            "group_figures_with_currency", "posted_ledger", "rates"
        )
        posted = posted.filter(wanted)
        cutoffs = self.ledger_cutoffs
        translated = currency.translate_by_account(
            currency.attach_rates(posted.filter(in_months), rates)
        )
        booked = revaluation.booked_amounts(posted, rates, cutoffs, months)
        gaps = reconcile.consolidation_differences(
            figures.filter(wanted & in_months), booked, cutoffs
        )
        return ledger.assemble_entries(
            ledger.filter_material_entries(translated, self.rules),
            revaluation.material_revaluations(
                posted, rates, cutoffs, self.rules.tolerance, months
            ),
            ledger.filter_material_entries(gaps, self.rules),
        )

    def _shuffles_lines(self, table: str) -> bool:
        """Whether journal lines meet a lookup that is too large to broadcast on their way into a table."""
        if table in ("mapped_journals", "unit_ledger"):
            return (
                not self.is_published("mapped_journals") and self.scopes.shuffles_facts
            )
        return (
            table in ("revalued_ledger", "flow_translated_ledger")
            and not self.rates.fits_broadcast
        )

    def _due(self, df: DataFrame) -> DataFrame:
        rows = filter_through_month(df, self.last_month)
        return (
            rows
            if self._years is None
            else rows.filter(F.year("period").isin(self._years))
        )
