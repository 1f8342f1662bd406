"""Entry point for ``python -m clickweir.llm`` and ``spark-submit``."""

from collections.abc import Sequence

from clickweir import cli
from clickweir.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job, then write its result as Parquet or show the first rows."""
    cli.run(
        "clickweir.llm",
        "Text corpus preparation on Spark.",
        cli.discover_commands(jobs),
        argv,
    )


if __name__ == "__main__":
    main()
