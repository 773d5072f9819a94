"""Console sink for debugging: whole rows, printed where they are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class ConsoleWriter:
    """Prints the rows of a partition to the console of the process that holds them.

    On a cluster that is the executor's log; in local mode it is the terminal.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.place = f"batch {epoch_id}, partition {partition_id}"
        self.rows = 0
        return True

    def process(self, row: Row) -> None:
        self.rows += 1
        print(row.line)

    def close(self, error: Exception | None) -> None:
        if self.rows:
            print(f"({self.place}: {self.rows} rows)", flush=True)


def start_console(stream: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Print every row of a stream untruncated, as one JSON line with its NULLs."""
    lines = stream.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
    return (lines.writeStream.foreach(ConsoleWriter()).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
