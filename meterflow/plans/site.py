"""Directory layout for the inputs and outputs of the load jobs."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from meterflow.sources.inbox import Inbox


@dataclass(frozen=True)
class Site:
    """Storage paths for one deployment (site).

    Attributes:
        inbox: landing directory for delivered CSV reports.
        received: parsed contents of the inbox files, so that no file is parsed twice.
        downloads: raw reports fetched by `export_to_table`.
        reports: cleaned reports for the latest refresh, each download, the last week and each month.
        stage: cleaned reports staged for the file loader.
        table: the readings table.
        appended: the file loader's append-only table of all staged rows.
        quarantine: rejected rows, files and requests.
        progress: checkpoints of the streaming jobs.
    """

    inbox: str
    received: str
    downloads: str
    reports: str
    stage: str
    table: str
    appended: str
    quarantine: str
    progress: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return a layout with every directory directly under `root`."""
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))

    def open_inbox(self, spark: SparkSession, drop_line_breaks: bool = True) -> Inbox:
        """Return the inbox, configured to quarantine malformed files under `inbox`."""
        return Inbox(
            spark,
            self.inbox,
            self.received,
            f"{self.quarantine}/inbox",
            drop_line_breaks,
        )
