"""Landing directories, read as streaming file sources with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.schema import LINE_COLUMNS, LOADED_LINE_SCHEMA
from tallyhouse.sources.csv_files import AS_LINES, physical_lines, write_csv


@dataclass(frozen=True)
class LineLanding:
    """A landing directory for Parquet files of loaded order lines."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def deliver(self, lines: DataFrame) -> None:
        """Append the order lines to the directory as new files."""
        lines.select(*LOADED_LINE_SCHEMA.names).write.mode("append").parquet(
            self.folder
        )

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame, oldest file first."""
        return self._reader().schema(LOADED_LINE_SCHEMA).parquet(self.folder)

    def _reader(self) -> DataStreamReader:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.options(**options)


class CsvLanding(LineLanding):
    """A landing directory for CSV exports.

    Whole files are streamed as text lines, so that a job can map each file's columns using its own header.
    """

    def deliver(self, lines: DataFrame) -> None:
        write_csv(lines.select(*LINE_COLUMNS), self.folder)

    def stream(self) -> DataFrame:
        return physical_lines(
            self._reader().schema("value string").options(**AS_LINES).text(self.folder)
        )
