"""Tests that recommendations are ranked in bounded-size tasks without affecting the results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickweir.plans.items import recommendations
from clickweir.plans.items.recommendations import AVERAGE_VIEWS, recommend
from clickweir.sinks.runs import RunFolder
from clickweir.sources.tables import BEHAVIOR_EVENTS
from tests.support import MIDNIGHT, at, make_dataframe, rows

ITEMS, CATEGORIES = 97, 6


def reference_recommendations(
    views: list[tuple[int, int]],
) -> list[tuple[int, int, int]]:
    """Return each user's top ten items by scoring every item they have not viewed."""
    items_by_user = defaultdict(set)
    for user, item in views:
        items_by_user[user].add(item)
    viewer_counts = Counter(item for _, item in set(views))
    category_totals = Counter(item % CATEGORIES for item in viewer_counts.elements())
    ranked_rows = []
    for user, items in sorted(items_by_user.items()):
        category_affinity = Counter(item % CATEGORIES for item in items)
        scores = {
            item: category_affinity[item % CATEGORIES]
            * (viewer_counts[item] / category_totals[item % CATEGORIES])
            + AVERAGE_VIEWS * (viewer_counts[item] / viewer_counts.total())
            for item in sorted(viewer_counts.keys() - items)
        }
        top_items = sorted(scores, key=scores.get, reverse=True)[:10]
        ranked_rows += [(user, rank, item) for rank, item in enumerate(top_items, 1)]
    return ranked_rows


@pytest.mark.parametrize("join", ["broadcast", "shuffled"])
def test_rankings_match_reference_with_bounded_users_per_task(
    spark, hot, monkeypatch, tmp_path, join
):
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 1000)
    if join == "shuffled":
        monkeypatch.setattr(recommendations, "MAX_BROADCAST_PLACES", -1)
    views = [
        (user, (user * step) ** 2 % ITEMS) for user in range(1000) for step in range(5)
    ]
    expected = reference_recommendations(views)
    hit, miss = (0, expected[0][2]), (1, ITEMS)
    events = [
        (user, item, item % CATEGORIES, "pv", at(event_time))
        for event_time, pairs in ((0, views), (MIDNIGHT, [hit, hit, miss]))
        for user, item in pairs
    ]
    run_folder = RunFolder(spark, str(tmp_path))
    recommendations_df = recommend(
        make_dataframe(spark, BEHAVIOR_EVENTS.schema, events), run_folder
    )

    assert rows(recommendations_df) == expected
    assert dict(rows(spark.read.parquet(run_folder.path("quality"))))["hit_rate"] == 0.5
    users_per_task = Counter(
        rows(recommendations_df.filter("rank = 1").select(F.input_file_name()))
    )
    assert max(users_per_task.values()) <= 50
