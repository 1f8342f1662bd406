"""Top-N per group and per sliding window, and leaderboard formatting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.text import format_template
from clickweir.functions.time import floor_div, utc_text
from clickweir.operators.skew import get_parallelism
from clickweir.operators.windows import (
    SlidingWindow,
    build_count_spans,
    split_into_blocks,
    sum_blocks,
    sum_spans,
)
from clickweir.storage import materialize

# Key pruning adds several stages, so it only pays off if exploding the spans adds this many rows.
RULE_OUT_FROM = 10_000_000


def top_n(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark keeps only ``n`` rows per group and input task before the shuffle, so a huge group does
    not end up in one task. If ``n`` is too large for that, salted partitions are ranked first.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")
    spark = df.sparkSession
    partitionings = [group_cols]
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        partitionings.insert(
            0, [*group_cols, F.pmod(F.hash(*df.columns), get_parallelism(spark))]
        )
    for partitioning in partitionings:
        rank = F.row_number().over(Window.partitionBy(*partitioning).orderBy(*order))
        df = df.withColumn("rank", rank).filter(f"rank <= {n}")
    return df


def top_n_per_window(counts: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` keys by count in each window, breaking ties by ascending key.

    The result has the columns ``window_end``, ``rank``, the key and ``cnt``.
    """
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), key], n)
    return ranked.select("window_end", "rank", key, "cnt")


def top_n_by_frequency(
    events: DataFrame, key: str, window: SlidingWindow, n: int = 3
) -> DataFrame:
    """Return the ``n`` most frequent keys per sliding window, as in ``top_n_per_window``."""
    spans = materialize(build_count_spans(events.filter(known(key)), [key], window))
    return sliding_top_n(spans, key, window, n)


def sliding_top_n(
    spans: DataFrame, key: str, window: SlidingWindow, n: int = 3
) -> DataFrame:
    """Compute ``top_n_per_window`` from the counts in ``spans``.

    ``spans`` is read multiple times and must not contain null keys.

    Most keys are too infrequent to reach the top ``n``. They are pruned for a whole block of
    windows at a time, and only the remaining candidates are counted per window. The result is exact.
    """
    extra_windows = spans.selectExpr("nvl(sum(last_window - first_window), 0)").first()[
        0
    ]
    if extra_windows < RULE_OUT_FROM:
        return top_n_per_window(sum_spans(spans, [key], window), key, n)
    block_size = max(1, (window.size // window.slide + 1) // 2)
    candidate_keys = materialize(
        _find_candidate_keys(spans, key, window, n, block_size)
    )
    candidate_spans = split_into_blocks(spans, block_size).join(
        candidate_keys, [key, "block"], "semi"
    )
    return top_n_per_window(sum_blocks(candidate_spans, [key], window), key, n)


def _find_candidate_keys(
    spans: DataFrame, key: str, window: SlidingWindow, n: int, block_size: int
) -> DataFrame:
    """Return the keys that may reach the top ``n`` in each block of ``block_size`` windows.

    Spans are grouped into cells by the first block that starts inside them. Spans that cover their
    cell's block give lower bounds for all of its windows, and the ``n``-th largest bound is the
    block's threshold (``bar``). Only a few cells overlap a block, so a key can reach the threshold
    only if its count in one of them is at least the threshold divided by the number of those cells.
    """
    block_offsets = range(-1, (window.overlap - 1) // block_size + 1)
    # Thresholds and candidates reuse one exchange only if their plans for it match. To ensure that,
    # the cell is made non-nullable and an always-true filter stops either bound from being pruned.
    cell = F.zeroifnull(floor_div(F.col("first_window") + (block_size - 1), block_size))
    cell_bounds = (
        spans.withColumn("cell", cell)
        .groupBy(key, "cell")
        .agg(
            F.sum("cnt").alias("at_most"),
            F.expr(
                f"sum(if(last_window >= (cell + 1) * {block_size} - 1, cnt, 0)) as at_least"
            ),
        )
        .filter("at_least <= at_most")
    )
    thresholds = (
        top_n(cell_bounds, ["cell"], [F.desc("at_least")], n)
        .filter(f"rank = {n}")
        .selectExpr("cell as block", "at_least as bar")
    )
    blocks = F.expr(
        f"explode(sequence(cell + {block_offsets[0]}, cell + {block_offsets[-1]}))"
    )
    return (
        cell_bounds.withColumn("block", blocks)
        .join(thresholds, "block", "left")
        .filter(f"at_most * {len(block_offsets)} >= coalesce(bar, 0)")
        .select(key, "block")
        .distinct()
    )


@dataclass(frozen=True)
class LeaderboardFormat:
    """Text templates for a leaderboard report.

    ``header`` may use ``{time}``, and ``entry`` may use ``{position}``, ``{key}`` and ``{count}``.
    """

    header: str = "Time: {time}"
    entry: str = "No. {position}: {key} ({count})"
    footer: str = "=" * 13
    first_position: int = 1

    def render(self, ranking: DataFrame, key: str) -> DataFrame:
        """Render a top-N ranking as one ``report`` per ``window_end``."""
        position = F.col("rank") + (self.first_position - 1)
        entry = format_template(
            self.entry, position=position, key=F.col(key), count=F.col("cnt")
        )
        entries = F.sort_array(F.collect_list(F.struct("rank", entry.alias("text"))))
        header = format_template(self.header, time=utc_text("window_end"))
        report = F.concat_ws("\n", header, entries["text"], F.lit(self.footer))
        return ranking.groupBy("window_end").agg(report.alias("report"))
