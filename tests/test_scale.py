"""Scalability tests: query plan structure and partition balance under data skew."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    lit,
    nullifzero,
    spark_partition_id,
    struct,
    when,
)

from logwake.analyses import clients, quality, status, traffic, visits
from logwake.models import recommendations
from logwake.operators import graphs, joins
from logwake.operators.ordered import split_skewed_keys, with_running_aggregates
from logwake.plans.inputs import read_log_lines, read_log_requests
from logwake.session import temporary_settings
from logwake.sources.pacing import simulate_realtime_feed
from tests.logs import make_df, collect_sorted_rows

ROW_COUNT = 90_000

# Make adaptive query execution (AQE) treat small test partitions like large ones on a cluster.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000 + 1)
    with temporary_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark.range(ROW_COUNT, numPartitions=8).withColumn("key", key)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_raw_text_shuffles(df: DataFrame) -> int:
    return len(
        re.findall(r"\) Exchange\nInput .*\bvalue#", explain_plan(df, "formatted"))
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_status_report_scans_one_column_once_and_skips_timestamp_parsing(
    spark, shop_dir
):
    plan = explain_plan(status.build_status_report(read_log_requests(spark, shop_dir)))
    assert plan.count("FileScan") == plan.count("regexp_") == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "gettimestamp" not in plan and "Python" not in plan


def test_top_ips_avoids_full_sort(spark, shop_dir):
    plan = explain_plan(clients.get_top_ips(read_log_requests(spark, shop_dir)))
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "analysis",
    [
        clients.active_clients,
        traffic.arrival_gaps,
        traffic.traffic_rollup,
        visits.slots_and_paths,
    ],
)
def test_analysis_parses_lines_once_and_aggregates_before_first_shuffle(
    spark, shop_dir, analysis
):
    plan = explain_plan(analysis(read_log_requests(spark, shop_dir)))
    assert (
        plan.count("FileScan")
        == plan.count("regexp_")
        == plan.count("gettimestamp")
        == 1
    )
    assert "Aggregate" in plan.rpartition("Exchange")[2]


def test_sessionization_avoids_sort(spark, shop_dir):
    assert "Sort" not in explain_plan(
        visits.slots_and_paths(read_log_requests(spark, shop_dir))
    )


def test_audit_shuffles_no_raw_text_and_feed_simulation_shuffles_it_once(
    spark, shop_dir
):
    assert (
        count_raw_text_shuffles(
            quality.audit_log_files(read_log_lines(spark, shop_dir))
        )
        == 0
    )
    assert (
        count_raw_text_shuffles(simulate_realtime_feed(read_log_lines(spark, shop_dir)))
        == 1
    )


def test_join_ranks_avoids_partition_skew(spark, skewed):
    requested_ranks = skewed.select("id", (col("key") + 1).alias("rank"))
    joined = recommendations.join_ranks(
        requested_ranks, spark.range(1, 6000).toDF("rank"), []
    )
    assert largest_task_share(joined) < 1 / 8
    assert joined.count() == ROW_COUNT


def test_running_sum_distributes_hot_key_across_partitions(skewed):
    running_sums = with_running_aggregates(
        skewed, ["key"], ["id"], sums={"so_far": lit(1)}
    )
    assert largest_task_share(running_sums) < 1 / 4


def test_split_skewed_keys_isolates_hot_key(skewed):
    regular_df, hot_key_df = split_skewed_keys(skewed, "key")
    assert collect_sorted_rows(hot_key_df.groupBy("key").count()) == [
        (0, ROW_COUNT // 3)
    ]
    assert regular_df.count() == ROW_COUNT - ROW_COUNT // 3


def test_split_skewed_keys_detects_hot_null_key(skewed):
    regular_df, hot_key_df = split_skewed_keys(
        skewed.withColumn("key", nullifzero("key")), "key"
    )
    assert (regular_df.count(), hot_key_df.count()) == (
        ROW_COUNT - ROW_COUNT // 3,
        ROW_COUNT // 3,
    )


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_lookup_is_broadcast_only_when_small_and_avoids_skew(
    skewed, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    totals = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(totals, "key")) > 1 / 3

    joined = skewed.join(joins.materialize_lookup(totals), "key")
    assert ("Broadcast" in explain_plan(joined)) == (limit > 0)
    assert largest_task_share(joined) < 1 / 5
    assert joined.count() == ROW_COUNT


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    salted = joins.salted_join(skewed, skewed.groupBy("key").count(), ["key"], ["id"])
    assert largest_task_share(salted) < 1 / 5


def test_lookup_size_estimate_includes_string_bytes(spark):
    strings_df = make_df(spark, [("é" * 1000,), (None,)], "text string")
    assert strings_df.agg(joins.estimate_total_bytes(strings_df)).first()[0] > 2000
    nested_df = strings_df.select(array(struct("text"), struct("text")).alias("twice"))
    assert nested_df.agg(joins.estimate_total_bytes(nested_df)).first()[0] > 4000
    with pytest.raises(TypeError, match="map"):
        joins.estimate_total_bytes(
            strings_df.select(create_map(lit(1), "text").alias("keyed"))
        )


def test_size_estimates_do_not_compound_across_graph_iterations(spark):
    chain = spark.range(60).select(
        col("id").alias("source"), (col("id") + 1).alias("target")
    )
    plan = explain_plan(graphs.connected_components(chain), "cost")
    leaf_sizes = re.findall(r"(?:Relation|LogicalRDD) .*sizeInBytes=([^,)]+)", plan)
    assert leaf_sizes and all(
        re.fullmatch(r"[\d.]+ (B|KiB)", size) for size in leaf_sizes
    )
