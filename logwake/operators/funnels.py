"""Ordered funnels within sessions."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from logwake.operators.sessions import (
    join_sessions,
    merge_slots,
    explode_session_slots,
    slot_aggregates,
    slot_of,
)
from logwake.storage import materialize


def session_funnel(
    df: DataFrame,
    keys: Sequence[str],
    gap: int,
    order_key: Column,
    stages: Sequence[Column],
) -> DataFrame:
    """Return one row per session (keys, ``start_time``) and ``stage`` reached.

    ``stages`` are two or more mutually exclusive conditions, numbered from 1; every session
    reaches stage 0. A session reaches a stage if it matches that stage and all earlier ones in
    ``order_key`` order. Taking the earliest match at each stage needs only min aggregations, so
    sessions are never sorted or collected.
    """
    last_stage = len(stages)
    if last_stage < 2:
        raise ValueError("A funnel needs at least two stages.")
    stage = col("stage")
    reached_at = col("reached_at")
    matched_stage = coalesce(
        *(
            when(condition, stage_number)
            for stage_number, condition in enumerate(stages, start=1)
        )
    )

    # Only intermediate stages need individual rows; the first and last aggregate to one per slot.
    boundary_aggs = {
        "reached_at": (F.min, when(stage == 1, order_key)),
        "last_chance": (F.max, when(stage == last_stage, order_key)),
    }
    is_intermediate = stage.between(2, last_stage - 1)
    steps = materialize(
        df.withColumn("stage", matched_stage)
        .groupBy(
            *keys,
            slot_of(gap),
            when(is_intermediate, stage).alias("step"),
            when(is_intermediate, order_key).alias("place"),
        )
        .agg(*slot_aggregates(boundary_aggs))
    )

    slots = steps.groupBy(*keys, "slot").agg(
        *(F.min(name).alias(name) for name in ("first_time", "reached_at")),
        *(F.max(name).alias(name) for name in ("last_time", "last_chance")),
    )
    sessions = materialize(merge_slots(slots, keys, gap, boundary_aggs))
    sessions_by_stage = [sessions, sessions.where(reached_at.isNotNull())]
    for stage_number in range(2, last_stage):
        stage_events = steps.where(col("step") == stage_number).select(
            *keys, col("first_time").alias("event_time"), "place"
        )
        sessions_by_stage.append(
            join_sessions(
                stage_events,
                explode_session_slots(sessions_by_stage[-1], gap),
                keys,
                gap,
            )
            .where(col("place") > reached_at)
            .groupBy(*keys, "start_time", "end_time", "last_chance")
            .agg(F.min("place").alias("reached_at"))
        )
    sessions_by_stage.append(
        sessions_by_stage[-1].where(col("last_chance") > reached_at)
    )

    stage_dfs = (
        stage_sessions.select(*keys, "start_time", lit(stage_number).alias("stage"))
        for stage_number, stage_sessions in enumerate(sessions_by_stage)
    )
    return functools.reduce(DataFrame.union, stage_dfs)
