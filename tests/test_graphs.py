"""Test connected components, PageRank and removal effects against in-memory reference results."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from clickweir import settings
from clickweir.definitions import load_definition
from clickweir.operators import components, removal
from clickweir.operators.walks import page_rank
from clickweir.plans.items.browsing import item_browse_rank
from clickweir.plans.marketing.attribution import (
    channel_removal_effects,
    removal_effects,
)
from clickweir.sources.tables import MARKETING_EVENTS
from tests.support import at, make_dataframe, query_duckdb, rows


@pytest.fixture
def tiny_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 2)
    with settings.applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        yield


def test_connected_components_handles_chain_and_star_across_chunks(
    spark, tiny_chunks, hot
):
    nodes = Random(5).sample(range(-(2**61), 2**61), 600)
    chain = nodes[:250]
    star = nodes[250:500]
    pairs = list(zip(nodes[500::2], nodes[501::2]))
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
        (7, 7),
    ]
    nodes_by_component = defaultdict(list)
    components_df = components.connected_components(
        make_dataframe(spark, "node bigint, other bigint", edges)
    )
    for node, component in rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_browse_rank_matches_random_walk_stationary_distribution(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd_dir":
        request.getfixturevalue("hot")
    views_sql = load_definition("stored_views")
    from_clause = (
        f"FROM ({views_sql}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL"
    )
    items = [
        item
        for (item,) in query_duckdb(
            data_dir, f"SELECT DISTINCT item_id {from_clause} ORDER BY 1"
        )
    ]
    edge_counts = np.zeros((len(items), len(items)))
    for item, next_item, count in query_duckdb(
        data_dir, load_definition("browse_steps")
    ):
        edge_counts[items.index(item), items.index(next_item)] = count
    damped_matrix = (
        0.85 * edge_counts / edge_counts.sum(axis=1, keepdims=True).clip(min=1)
    )
    transition_matrix = damped_matrix + (
        1 - damped_matrix.sum(axis=1, keepdims=True)
    ) / len(items)

    actual_items, scores, incoming_counts = zip(
        *rows(item_browse_rank(spark, data_dir))
    )
    assert (list(actual_items), list(incoming_counts)) == (
        items,
        list(edge_counts.sum(axis=0)),
    )
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=1e-7
    )


def test_page_rank_is_accurate_with_many_isolated_nodes(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 4, 1), (4, 3, 50), (4, 5, 1), (6, 1, 1)]
    damped_matrix = np.zeros((7, 7))
    for node, target, count in edges:
        damped_matrix[node, target] = count
    damped_matrix *= 0.85 / damped_matrix.sum(axis=1, keepdims=True).clip(min=1)
    visits = np.linalg.inv(np.eye(7) - damped_matrix).sum(axis=0)
    nodes_df = spark.range(400_007).toDF("node")
    scores_df = page_rank(
        nodes_df, make_dataframe(spark, "node bigint, target bigint, cnt bigint", edges)
    )
    actual = [score for _, score, _ in rows(scores_df.filter("node < 7"))]
    assert actual == pytest.approx(visits / (400_000 + visits.sum()), rel=1e-6, abs=0)


def click_paths(data_dir):
    """Yield ``[None, *channels, converted]`` per user with clicks; None is the start state."""
    from_clause = "FROM marketing_events WHERE user_id IS NOT NULL AND ts IS NOT NULL"
    events = query_duckdb(
        data_dir,
        f"SELECT DISTINCT user_id, epoch_us(ts), channel, behavior {from_clause}",
    )
    for user_id in {event[0] for event in events}:
        user_events = [event[1:] for event in events if event[0] == user_id]
        install_ts = min(
            (ts for ts, _, behavior in user_events if behavior == "install"),
            default=np.inf,
        )
        clicks = [
            (ts, channel)
            for ts, channel, behavior in user_events
            if behavior == "click" and ts <= install_ts
        ]
        clicks = [click for click in clicks if click[1] is not None]
        if clicks:
            yield [
                None,
                *(channel for _, channel in sorted(clicks)),
                bool(install_ts < np.inf),
            ]


def conversion_probability(transitions: Counter, removed=None) -> float:
    outgoing_counts = Counter(node for node, _ in transitions.elements())
    probs = Counter()
    for _ in range(2000):
        prev_probs = probs + Counter([True])
        probs = Counter()
        for (node, target), count in transitions.items():
            probs[node] += (
                0
                if target == removed
                else prev_probs[target] * count / outgoing_counts[node]
            )
    return probs[None]


@pytest.mark.parametrize(
    ("tables", "tile_nodes"), [("medium_dir", 500), ("odd_dir", 500), ("small_dir", 2)]
)
def test_removal_effects_match_leave_one_out_recomputation(
    spark, request, monkeypatch, tables, tile_nodes
):
    monkeypatch.setattr(removal, "TILE_NODES", tile_nodes)
    data_dir = request.getfixturevalue(tables)
    transitions = Counter(
        transition for path in click_paths(data_dir) for transition in pairwise(path)
    )
    actual = rows(channel_removal_effects(spark, data_dir))
    assert [row[0] for row in actual] == sorted(
        {node for node, _ in transitions} - {None}
    )
    baseline_prob = conversion_probability(transitions)
    for channel, *metrics in actual:
        removal_prob = conversion_probability(transitions, removed=channel)
        assert metrics == pytest.approx(
            [baseline_prob, removal_prob, 1 - removal_prob / baseline_prob], abs=1e-9
        )


def test_removal_probabilities_match_direct_solve_on_large_cyclic_graph(spark):
    rng, n_channels = Random(14), 2100
    transitions = Counter({(0, 0): 1000, (1, 2): 5000, (2, 1): 5000})
    for node in range(n_channels):
        targets = [
            rng.randrange(3),
            rng.randrange(n_channels),
            rng.choice(["won", "lost"]),
        ]
        transitions.update([("start", node), *((node, target) for target in targets)])
    state_index = {
        state: i for i, state in enumerate([*range(n_channels), "start", "won", "lost"])
    }
    transition_matrix = np.zeros((n_channels + 3, n_channels + 3))
    for (node, target), count in transitions.items():
        transition_matrix[state_index[node], state_index[target]] = count
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True).clip(min=1)

    def solve_conversion_probability(removed):
        masked_matrix = transition_matrix * (np.arange(n_channels + 3) != removed)
        return np.linalg.solve(
            np.eye(n_channels + 3) - masked_matrix,
            transition_matrix[:, state_index["won"]],
        )[n_channels]

    def to_channel(state):
        return None if isinstance(state, str) else state

    edges = [
        (to_channel(src), to_channel(dst), dst == "won", count)
        for (src, dst), count in transitions.items()
    ]
    schema = "node int, target int, success boolean, cnt bigint"
    actual = rows(
        removal.compute_removal_probabilities(make_dataframe(spark, schema, edges))
    )
    assert len(actual) == n_channels and actual[0][1] == pytest.approx(
        solve_conversion_probability(removed=-1), abs=1e-9
    )
    for node in (0, 1, n_channels - 1):
        assert actual[node][2] == pytest.approx(
            solve_conversion_probability(removed=node), abs=1e-9
        )


def test_removal_effects_are_zero_without_installs(spark):
    events_df = make_dataframe(
        spark, MARKETING_EVENTS.schema, [("a", "click", "mail", at(1))]
    )
    assert rows(removal_effects(events_df)) == [("mail", 0.0, 0.0, 0.0)]
