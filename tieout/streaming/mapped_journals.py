"""Streaming job that maps journal lines as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tieout.operators.frames import conform_output
from tieout.operators.journals import (
    conform_journals,
    mapped_journals,
    unreadable_journal_lines,
)
from tieout.plans.close import Close
from tieout.schemas import PUBLISHED_TABLES
from tieout.sources.sinks import Output
from tieout.streaming.base import StreamingJob


class MappedJournalStream(StreamingJob):
    """Maps each journal line using the lookup tables of ``close`` and appends it to ``mapped_journals`` exactly once.

    Malformed lines go to ``rejected_journal_lines``. The job is stateless: each line is mapped independently.
    """

    table = "journal_lines"

    def __init__(self, close: Close, folder: str | None = None) -> None:
        self._close = close
        self._out = Output(close.spark, folder)
        super().__init__(close.spark, self._out.folder)

    def read(self) -> DataFrame:
        return self._out.read("mapped_journals")

    def _sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        account_map, scopes = self._close.build("account_map", "scopes")
        mapped = mapped_journals(
            conform_journals(lines), account_map, scopes, self._close.rules
        )
        output = conform_output(mapped, PUBLISHED_TABLES["mapped_journals"])
        sinks = {
            "mapped_journals": output.writeStream.partitionBy("period"),
            "rejected_journal_lines": unreadable_journal_lines(lines).writeStream,
        }
        return {
            name: sink.format("parquet").option("path", self._out.path(name))
            for name, sink in sinks.items()
        }
