"""Test distributed operators against brute-force results, covering hot keys, null keys and ties."""

import collections
import itertools
import random

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    size,
    unix_seconds,
    when,
)

from logwake.functions.times import period_index
from logwake.operators import graphs, tiles
from logwake.operators.cooccurrence import top_cooccurrences
from logwake.operators.funnels import session_funnel
from logwake.operators.joins import salted_join
from logwake.operators.ordered import (
    as_of_join,
    sort_key,
    with_lag_lead,
    with_running_aggregates,
    with_trailing_sums,
)
from logwake.operators.ranking import exact_percentiles, with_global_rank
from logwake.operators.sequences import mine_frequent_sequences
from logwake.operators.sessions import sessionize
from tests.logs import at, make_df, sort_rows, collect_sorted_rows

ORDER = ["event_time", "id"]


@pytest.fixture(scope="module")
def events(spark: SparkSession) -> DataFrame:
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            at(
                rng.choice(
                    [
                        0,
                        0,
                        3599,
                        3600,
                        rng.randrange(-9000, 9000),
                        rng.randrange(3500, 3700),
                    ]
                )
            ),
            event_id,
            rng.choice([0, 1, 7, -3, 20_000, 10**12]),
        )
        for event_id in rng.sample(range(-900, 900), 600)
    ]
    rows.append(("single", at(5), 1000, 1))
    return make_df(
        spark, rows, "key string, event_time timestamp, id bigint, amount bigint"
    )


def make_session_events_df(spark: SparkSession, sessions: list[str]) -> DataFrame:
    """Build one session per string and one event per letter, in tied pairs 40 seconds apart."""
    rows = [
        (
            session_index % 3,
            at(session_index * 100_000 + position // 2 * 40),
            position,
            letter,
        )
        for session_index, session in enumerate(sessions)
        for position, letter in enumerate(session)
    ]
    return make_df(
        spark, rows, "key int, event_time timestamp, id bigint, letter string"
    )


def make_edges_df(spark: SparkSession, pairs: list[tuple[int, int]]) -> DataFrame:
    return make_df(spark, pairs, "source bigint, target bigint")


@pytest.mark.parametrize("levels", [0, 1, 2])
def test_lag_lead_matches_window_functions(events, levels):
    blocks = [["event_time", shiftright("id", 7)], [period_index("event_time", 3600)]][
        :levels
    ]
    window = Window.partitionBy("key").orderBy(*ORDER)
    actual = with_lag_lead(
        events, ["key"], ORDER, blocks, previous=["id"], following=["amount"]
    )
    expected = events.select("*", lag("id").over(window), lead("amount").over(window))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("block_seconds", [None, 1, 3600])
def test_running_aggregates_match_per_key_window(events, block_seconds):
    amount = col("amount")
    sparse_id = when(col("id") % 50 == 0, col("id"))
    block = block_seconds and period_index("event_time", block_seconds)
    actual = with_running_aggregates(
        events,
        ["key"],
        ["event_time"],
        block,
        sums={"s": amount},
        maxima={"m": sparse_id},
        totals={"t": amount},
    )
    window = Window.partitionBy("key").orderBy("event_time")
    expected = events.select(
        "*",
        F.sum(amount).over(window),
        F.max(sparse_id).over(window),
        F.sum(amount).over(Window.partitionBy("key")),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("reach", [0, 1, 59, 4000])
def test_trailing_sums_span_block_boundaries(events, reach):
    window = (
        Window.partitionBy("key")
        .orderBy(unix_seconds("event_time"))
        .rangeBetween(-reach, 0)
    )
    actual = with_trailing_sums(events, ["key"], "event_time", recent=("amount", reach))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        events.select("*", F.sum("amount").over(window))
    )


def test_as_of_join_forward_fills_across_empty_blocks(spark):
    left = make_df(
        spark,
        [("a", at(second)) for second in (-1, 0, 50_000, 90_000)] + [("b", at(5))],
        "key string, time timestamp",
    )
    right = make_df(
        spark,
        [("a", at(0), "old"), ("a", at(90_000), None), ("c", at(0), "other")],
        "key string, time timestamp, label string",
    )
    assert collect_sorted_rows(as_of_join(left, right, ["key"], "time")) == [
        ("a", -1, None),
        ("a", 0, "old"),
        ("a", 50_000, "old"),
        ("a", 90_000, None),
        ("b", 5, None),
    ]


def test_sort_key_orders_extreme_values(spark):
    pairs = list(
        itertools.product([-(10**10), -1, 0, 10**11], [-(2**63), -1, 0, 2**63 - 1])
    )
    df = make_df(
        spark, [(at(t), n) for t, n in pairs], "event_time timestamp, id bigint"
    )
    keys = [row[2] for row in collect_sorted_rows(df.select("*", sort_key(*ORDER)))]
    assert all(low < high for low, high in itertools.pairwise(keys))


def test_percentiles_use_nearest_rank_method(events):
    amounts_by_key = collections.defaultdict(list)
    for key, amount in collect_sorted_rows(events.select("key", "amount")):
        amounts_by_key[key].append(amount)
    percentiles = {f"p{percent}": percent for percent in (0, 17, 50, 83, 100)}
    expected = [
        (
            key,
            *(
                amounts[max(-(-len(amounts) * p // 100), 1) - 1]
                for p in percentiles.values()
            ),
        )
        for key, amounts in amounts_by_key.items()
    ]
    assert collect_sorted_rows(
        exact_percentiles(events, ["key"], "amount", percentiles)
    ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    lookup = make_df(
        spark, [("hot", 1), ("a", 2), ("absent", 3)], "key string, extra int"
    )
    salted = salted_join(events, lookup, ["key"], ["id"], how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        events.join(lookup, "key", how)
    )


def test_global_rank_matches_unpartitioned_window(events):
    order = [desc("key"), *ORDER]
    expected = events.withColumn("rank", row_number().over(Window.orderBy(*order)))
    assert collect_sorted_rows(with_global_rank(events, order)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("gap", [1, 60, 1800])
def test_sessions_split_only_when_inactivity_exceeds_gap(events, gap):
    expected = []
    for key, second in collect_sorted_rows(events.select("key", "event_time")):
        if not expected or expected[-1][0] != key or second - expected[-1][2] > gap:
            expected.append((key, second, second, 0))
        expected[-1] = (key, expected[-1][1], second, expected[-1][3] + 1)
    assert (
        collect_sorted_rows(sessionize(events, ["key"], gap, {"rows": (F.sum, lit(1))}))
        == expected
    )


@pytest.mark.parametrize("steps", ["ab", "abcde"])
def test_funnel_requires_stages_in_order(spark, steps):
    rng = random.Random(5)
    sessions = ["".join(rng.choices("abcdex", k=rng.randint(1, 30))) for _ in range(60)]
    expected = [
        (session_index % 3, session_index * 100_000, stage)
        for session_index, session in enumerate(sessions)
        for stage in range(len(steps) + 1)
        if contains_subsequence(session, steps[:stage])
    ]
    stages = [col("letter") == step for step in steps]
    actual = session_funnel(
        make_session_events_df(spark, sessions), ["key"], 60, sort_key(*ORDER), stages
    )
    assert collect_sorted_rows(actual) == sort_rows(expected)


def contains_subsequence(text: str, pattern: str | tuple[str, ...]) -> bool:
    remaining = iter(text)
    return all(letter in remaining for letter in pattern)


def test_session_compaction_preserves_sequence_counts(spark):
    rng = random.Random(11)
    weights = [60, 30, 6, 2, 1]
    lengths = [1, 4, 30, 120]
    sessions = [
        "".join(rng.choices("abcde", weights, k=rng.choice(lengths))) for _ in range(99)
    ]
    sessions.append("a" * 2000 + "zedcb")
    support_counts = {
        pattern: sum(contains_subsequence(session, pattern) for session in sessions)
        for length in (2, 3, 4)
        for pattern in itertools.product("abcdez", repeat=length)
    }
    assert 7 in support_counts.values()
    actual = mine_frequent_sequences(
        make_session_events_df(spark, sessions),
        ["key"],
        60,
        sort_key(*ORDER),
        col("letter"),
        min_share=0.07,
        min_sessions=2,
    )
    assert collect_sorted_rows(actual) == sort_rows(
        (list(p), n) for p, n in support_counts.items() if n >= 7
    )


@pytest.mark.parametrize(
    ("k", "min_shared", "block_items"), [(3, 2, 1500), (50, 1, 2), (2, 2, 1), (2, 1, 8)]
)
def test_top_cooccurrences_match_brute_force(spark, k, min_shared, block_items):
    rng = random.Random(2)
    items = [*map(str, range(40)), "é", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
    rows = [
        (member, item)
        for member in range(60)
        for item in rng.choices(items, k=rng.randint(1, 5))
    ]
    rows += [(crawler, item) for crawler in (-1, -2) for item in items] + [
        (99, "alone")
    ]
    rows += [(-3, item) for item in items[10:35]] + [
        (member, "late") for member in (-3, 5, 6)
    ]
    members_by_item = collections.defaultdict(set)
    for member, item in rows:
        members_by_item[item].add(member)
    expected = []
    for item, members in members_by_item.items():
        ranked = sorted(
            (-len(members & members_by_item[other]), other)
            for other in members_by_item
            if other != item
        )
        expected += [
            (
                item,
                position,
                other,
                -neg_shared,
                -neg_shared / len(members | members_by_item[other]),
            )
            for position, (neg_shared, other) in enumerate(ranked[:k], start=1)
            if -neg_shared >= min_shared
        ]
    memberships = make_df(spark, rows, "member int, item string")
    assert collect_sorted_rows(
        top_cooccurrences(memberships, k, min_shared, block_items)
    ) == sort_rows(expected)


@pytest.mark.parametrize("catalogue", [4000, 8000])
def test_pair_count_stays_linear_in_catalogue_size_with_crawlers(
    spark, monkeypatch, catalogue
):
    pair_counts = []
    original_tile_inputs = tiles._tile_inputs

    def spy_tile_inputs(*args):
        inputs = original_tile_inputs(*args)
        pair_counts.append(
            inputs.agg(F.sum(size("entries") * size("other_entries"))).first()[0]
        )
        return inputs

    monkeypatch.setattr(tiles, "_tile_inputs", spy_tile_inputs)
    viewers = explode(array(lit(-1), lit(-2), floor(col("id") / 2)))
    memberships = spark.range(catalogue).select(viewers, "id").toDF("member", "item")
    actual = top_cooccurrences(memberships, 3, 2).select(
        "item", "position", "other", "shared"
    )
    expected = [
        (item, position, other, 3 if position == 1 else 2)
        for item in range(catalogue)
        for position, other in enumerate(
            [item ^ 1, *((2, 3) if item < 2 else (0, 1))], start=1
        )
    ]
    assert collect_sorted_rows(actual) == expected
    assert sum(pair_counts) < 2 * catalogue


def test_page_rank_redistributes_dangling_node_scores_uniformly(spark):
    weights = {(0, 1): 0.75, (0, 2): 0.25, (1, 0): 1.0, (3, 2): 1.0}
    scores = [0.2] * 5
    for _ in range(7):
        dangling_share = (scores[2] + scores[4]) / 5
        inflows = [
            sum(scores[a] * w for (a, b), w in weights.items() if b == n)
            for n in range(5)
        ]
        scores = [0.15 / 5 + 0.85 * (inflow + dangling_share) for inflow in inflows]
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_df(spark, rows, "source bigint, target bigint, share double")
    ranked = graphs.page_rank(spark.range(5).toDF("node"), edges, 7, 0.85)
    assert [score for _, score in collect_sorted_rows(ranked)] == pytest.approx(
        scores, rel=1e-12
    )


def test_shortest_paths_traverse_long_chain_and_prefer_smallest_predecessor(spark):
    pairs = [*itertools.pairwise(range(14)), (13, 0), (0, 50), (50, 2), (60, 0)]
    actual = graphs.shortest_paths(
        spark.range(1).toDF("node"), make_edges_df(spark, pairs)
    )
    assert collect_sorted_rows(actual) == [
        (0, 0, None),
        *((n, n, n - 1) for n in range(1, 14)),
        (50, 1, 0),
    ]


def test_shortest_paths_with_shortcuts_match_bfs_on_long_chains(spark):
    rng = random.Random(4)
    node_ids = rng.sample(range(10_000), 2000)
    extra_edges = [
        (100, 900),
        (20, 1500),
        (1499, 1501),
        (1700, 1650),
        (300, 299),
        (1999, 0),
    ]
    pairs = [
        *itertools.pairwise(node_ids),
        *((node_ids[a], node_ids[b]) for a, b in extra_edges),
    ]
    pairs += [(-1, -2), (-2, -1), (-2, node_ids[1200])]
    expected, frontier = {node_ids[0]: (0, None)}, {node_ids[0]}
    while frontier:
        frontier_edges = sorted(
            (a, b) for a, b in pairs if a in frontier and b not in expected
        )
        for source, target in frontier_edges:
            expected.setdefault(target, (expected[source][0] + 1, source))
        frontier = {target for _, target in frontier_edges}
    start = make_df(spark, [(node_ids[0],)], "node bigint")
    actual = graphs.shortest_paths(start, make_edges_df(spark, pairs))
    assert collect_sorted_rows(actual) == sorted(
        (node, *path_info) for node, path_info in expected.items()
    )


def test_search_takes_logarithmic_steps_on_bidirectional_chains(spark):
    shuffled_ids = random.Random(5).sample(range(3000, 4000), 1000)
    chains = [
        [0, *node_ids]
        for node_ids in (range(1, 1001), range(2999, 1999, -1), shuffled_ids)
    ]
    pairs = [pair for chain in chains for pair in itertools.pairwise(chain)]
    pairs += [(node, -node) for node in shuffled_ids]
    edges = make_edges_df(
        spark, [*pairs, *((target, source) for source, target in pairs)]
    )
    frontiers = list(
        itertools.islice(
            graphs.iter_search_frontiers(spark.range(1).toDF("node"), edges), 40
        )
    )
    assert len(frontiers) <= 25
    depths = dict(
        row for frontier in frontiers for row in collect_sorted_rows(frontier)
    )
    assert all(
        depths[node] == depth for chain in chains for depth, node in enumerate(chain)
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = list(range(300))
    star = list(range(1000, 1200))
    pairs = [
        *itertools.pairwise(chain),
        *((star[0], n) for n in star),
        (7, 6),
        (5000, 5000),
    ]
    components = collections.defaultdict(list)
    for node, component in collect_sorted_rows(
        graphs.connected_components(make_edges_df(spark, pairs))
    ):
        components[component].append(node)
    assert sorted(components.values()) == [chain, star]
    assert all(component_id in nodes for component_id, nodes in components.items())
