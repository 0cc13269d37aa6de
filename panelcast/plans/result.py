"""The result type returned by jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_number

from panelcast.sources.tables import write_reports


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, its user-facing reports, and whether its checks passed."""

    table: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    ok: bool = True

    def with_stored_reports(self, folder: str) -> "JobResult":
        """Eagerly write the reports to `folder` and return a copy with the stored reports."""
        return replace(self, reports=write_reports(self.reports, folder))

    def show(self, max_rows: int = 40) -> None:
        """Print the reports."""
        for title, report in self.reports.items():
            print(title.replace("_", " ").capitalize())
            double_columns = [
                name for name, dtype in report.dtypes if dtype == "double"
            ]
            report.withColumns(
                {name: format_number(name, 3) for name in double_columns}
            ).show(max_rows, truncate=60)
