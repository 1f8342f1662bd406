"""Console sink for monitoring a job. Rows are fetched one partition at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.text import format_template


def print_rows(df: DataFrame, label: Column | str) -> None:
    """Print every row as ``label> {...}``."""
    row_json = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    )
    _print_lines(
        df.select(
            format_template("{label}> {values}", label=F.lit(label), values=row_json)
        )
    )


def print_reports(reports: DataFrame) -> None:
    """Print each window's ``report`` verbatim, ordered by ``window_end``."""
    _print_lines(reports.orderBy("window_end").select("report"))


def _print_lines(lines: DataFrame) -> None:
    for (line,) in lines.toLocalIterator():
        print(line, flush=True)
