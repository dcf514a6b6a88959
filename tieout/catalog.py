"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tieout.controls import deliveries, exports, journals, ledger
from tieout.incremental import (
    documents,
    late_postings,
    next_month,
    reclose,
    scope_history,
    workbooks,
)
from tieout.learning import account_suggestions, anomalies, trends
from tieout.plans import files, handover, jobs, loading, month_end, steps
from tieout.reports import (
    audit,
    consolidation,
    differences,
    explanations,
    financials,
    intercompany,
)
from tieout.streaming.group_figures import GroupFigureStream
from tieout.streaming.mapped_journals import MappedJournalStream
from tieout.streaming.package_gaps import PackageGapStream
from tieout.streaming.resent_documents import ResentDocumentStream

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions with signature ``(spark, data_dir, ...) -> DataFrame``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


JOBS_BY_AREA = {
    "close": _discover_jobs(month_end, jobs, steps, handover),
    "files": _discover_jobs(loading, files),
    "controls": _discover_jobs(deliveries, journals, exports, ledger),
    "reports": _discover_jobs(
        financials, consolidation, differences, explanations, intercompany, audit
    ),
    "incremental": _discover_jobs(
        workbooks, documents, scope_history, next_month, late_postings, reclose
    ),
    "learning": _discover_jobs(account_suggestions, trends, anomalies),
}
JOBS = {
    name: job for area_jobs in JOBS_BY_AREA.values() for name, job in area_jobs.items()
}

# Jobs that write their own output and return it. For all other jobs, the caller must write the result.
SELF_PUBLISHING_JOBS = {
    *_discover_jobs(month_end, jobs, handover, loading),
    *JOBS_BY_AREA["incremental"],
    files.convert_export_folder.__name__,
    files.map_journal_folder.__name__,
}

STREAMS = {
    "mapped_journals": MappedJournalStream,
    "package_gaps": PackageGapStream,
    "group_figures": GroupFigureStream,
    "resent_documents": ResentDocumentStream,
}
