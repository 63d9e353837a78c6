"""Reports that record the outcome of each run in a load."""

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.json_text import UNREADABLE
from tillroll.plans.sales.runs import describe_stop_cause
from tillroll.scratch import materialize
from tillroll.sources.landing import REPORTS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The outcome of each run in a load. Failed runs have a non-null ``error_text``.

    ``path`` is set when the report is published, which happens after the load's last write.
    """

    runs: DataFrame
    failed_count: int
    good_days: list[date]
    path: str | None = None

    @classmethod
    def of(cls, runs: DataFrame) -> "RunReport":
        """Materialize the run outcomes and build an unpublished report."""
        runs = materialize(runs)
        daily_counts = (
            runs.groupBy("request_date")
            .agg(F.count("*").alias("runs"), F.count("error_text").alias("failed"))
            .collect()
        )
        good_days = sorted(
            row.request_date for row in daily_counts if row.failed < row.runs
        )
        return cls(runs, sum(row.failed for row in daily_counts), good_days)

    @property
    def good_runs(self) -> DataFrame:
        return self.runs.filter(F.isnull("error_text"))

    @property
    def failed_runs(self) -> DataFrame:
        return self.runs.filter(F.isnotnull("error_text"))

    def publish(self, out_dir: str) -> "RunReport":
        """Write the report under ``out_dir/_reports`` and log a warning if any run failed."""
        path = f"{out_dir}/{REPORTS}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.runs.write.parquet(path)
        if self.failed_count:
            log.warning(
                "%d runs failed; their causes are in %s", self.failed_count, path
            )
        return replace(self, path=path)


def unreadable_response_error() -> Column:
    """Return the error message if the run stopped at an unreadable response, otherwise null."""
    return F.when(F.col("stop_kind") == UNREADABLE, describe_stop_cause())
