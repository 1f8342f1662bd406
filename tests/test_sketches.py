"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from clickweir.definitions import load_definition
from clickweir.plans.audience import reach
from clickweir.plans.monitoring.disorder import approx_arrival_delay_quantiles
from clickweir.plans.traffic.visitors import approx_unique_visitors_stream
from clickweir.plans.web.pages import approx_heavy_hitter_urls, find_heavy_hitter_urls
from tests.support import query_duckdb, rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected):
    estimates, exact = (
        {row[:-1]: row[-1] for row in table} for table in (actual, expected)
    )
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_unique_visitors_per_hour(spark, data_dir):
    views_sql = load_definition("topic_views")
    query = f"SELECT window_end, count(*), count(DISTINCT user_id) FROM ({views_sql}) GROUP BY ALL"
    assert_estimates_close(
        rows(approx_unique_visitors_stream(spark, data_dir)),
        query_duckdb(data_dir, query),
    )


def test_approx_reach_per_day_week_and_all_time(spark, data_dir):
    query = f"""
        SELECT category_id, grain, period_start, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                     unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
              FROM ({load_definition("stored_views")}))
        WHERE user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL"""
    assert_estimates_close(
        rows(reach.approx_category_reach(spark, data_dir)),
        query_duckdb(data_dir, query),
    )


def test_approx_audience_overlap_for_all_category_pairs(spark, data_dir):
    viewers_sql = """
        SELECT category_id, list(user_id) FROM behavior_events
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL"""
    audience = {
        category: set(users) for category, users in query_duckdb(data_dir, viewers_sql)
    }
    actual = rows(reach.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (a, b) for a in audience for b in audience if a < b
    )
    for a, b, overlap in actual:
        tolerance = max(2, 0.03 * len(audience[a] | audience[b]))
        assert overlap == pytest.approx(len(audience[a] & audience[b]), abs=tolerance)


def test_audience_estimates_at_high_cardinality(spark):
    events_df = spark.range(900_000).selectExpr(
        "int(id div 300000) as category_id",
        "id - 100000 * (id div 300000) as user_id",
        "'pv' as behavior",
        "timestamp_seconds(0) as ts",
    )
    overlaps = [row[2] for row in rows(reach.estimate_audience_overlap(events_df))]
    assert overlaps == pytest.approx([100_000, 0, 100_000], abs=0.03 * 500_000)
    sizes = [
        row[3]
        for row in rows(reach.reach(reach.build_daily_audience_sketches(events_df)))
    ]
    assert sizes == pytest.approx([300_000] * 9, rel=0.05)


def test_heavy_hitter_urls_per_day(spark, data_dir):
    counts_sql = f"""
        SELECT ts::DATE AS day, url, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM ({load_definition("web_requests")}) GROUP BY day, url"""
    actual = {
        row[:2]: row[2:] for row in rows(approx_heavy_hitter_urls(spark, data_dir))
    }
    for day, url, count, total in query_duckdb(data_dir, counts_sql):
        if (day, url) in actual:
            assert count >= 0.003 * total
            assert actual.pop((day, url)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not actual


def test_heavy_hitter_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url = "case when id % 200 = 0 then 'heavy' when id % 400 = 1 then 'light' else string(id) end"
    requests_df = spark.range(400_000).selectExpr(
        f"{url} as url", "timestamp_seconds(0) as ts"
    )
    actual = rows(find_heavy_hitter_urls(requests_df).drop("day"))
    assert actual == [("heavy", pytest.approx(2000, abs=200), 400_000)]


def test_arrival_delay_percentiles_stay_within_rank_error(spark, data_dir):
    delays = {}
    topics = {"behavior_lines": "parsed_clickstream", "access_lines": "parsed_web_log"}
    for topic, definition_name in topics.items():
        daily_delays_sql = f"""
            SELECT received_at::DATE, list(epoch_us(received_at) - epoch_us(ts))
            FROM ({load_definition(definition_name)}) WHERE reason IS NULL GROUP BY ALL"""
        for day, delays_us in query_duckdb(data_dir, daily_delays_sql):
            delays[topic, day] = sorted(delay // 1000 for delay in delays_us)
    actual = rows(approx_arrival_delay_quantiles(spark, data_dir))
    keys = [
        (*key, percentile) for key in sorted(delays) for percentile in (50, 90, 95, 99)
    ]
    assert [row[:3] for row in actual] == keys
    for topic, day, percentile, event_count, delay in actual:
        exact = delays[topic, day]
        tolerance = 0.002 * event_count + 1
        min_rank = bisect_left(exact, delay) + 1
        max_rank = bisect_right(exact, delay)
        assert event_count == len(exact) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= event_count * percentile / 100
            <= max_rank + tolerance
        )
