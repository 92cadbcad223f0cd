"""The landing zone: CSV files partitioned by month."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightloom.filesystem import exists, touch
from flightloom.functions.text import looks_like_header
from flightloom.layout import HEADER
from flightloom.sinks.partitions import (
    overwrite_partitions,
    get_partition_path,
    list_partitions,
)
from flightloom.sources.files import as_unnumbered_lines
from flightloom.sources.tables import FLIGHT_LINES, empty_dataframe

SUCCESS_MARKER = "_SUCCESS"

# The lines are already CSV. The CSV writer is used only to add a header to every file, by writing
# a single column whose name is the header line. To prevent quoting, the separator and comment
# characters are set to ones that never appear in a cleaned line.
CSV_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "comment": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """CSV files in ``ym=<yyyyMM>`` partitions, each file starting with the header.

    A month is always overwritten in full. It counts as landed once its partition has a success marker,
    which is written last, so ingest progress can be read from the landing zone itself.
    """

    spark: SparkSession
    folder: str

    def months(self) -> list[str]:
        """Return the fully written months, in order."""
        partitions = list_partitions(self.spark, self.folder, "ym")
        return [ym for ym in partitions if exists(self.spark, self._marker(ym))]

    def replace_months(self, lines: DataFrame, months: Sequence[str]) -> None:
        """Overwrite ``months`` with cleaned ``(ym, line_text)`` rows. Each task writes one file per month."""
        line = col("line_text")
        data_rows = lines.filter(~looks_like_header(line)).select(
            line.alias(HEADER), "ym"
        )
        overwrite_partitions(data_rows, self.folder, "ym", months, "csv", CSV_OPTIONS)
        for ym in sorted(months):
            touch(self.spark, self._marker(ym))

    def lines(self) -> DataFrame:
        """Read complete months as ``(ym, file_path, line_no, line_text)``, headers included. Lines are not numbered."""
        folders = [get_partition_path(self.folder, "ym", ym) for ym in self.months()]
        if not folders:
            return empty_dataframe(self.spark, f"ym string, {FLIGHT_LINES.schema}")
        raw_lines = (
            self.spark.read.schema("ym string, line_text string")
            .option("basePath", self.folder)
            .text(folders)
        )
        return as_unnumbered_lines(raw_lines)

    def flight_rows(self) -> DataFrame:
        """Return ``(ym, line_text)`` for every landed flight."""
        return (
            self.lines()
            .filter(~looks_like_header(col("line_text")))
            .select("ym", "line_text")
        )

    def _marker(self, ym: str) -> str:
        return f"{get_partition_path(self.folder, 'ym', ym)}/{SUCCESS_MARKER}"
