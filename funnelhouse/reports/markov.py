"""Channel attribution based on removal effects in a Markov chain of contact journeys."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, lit, sequence

from funnelhouse.functions.parsing import parse_id
from funnelhouse.models.staging import Staging
from funnelhouse.operators.linear import solve_fixed_point
from funnelhouse.operators.sequences import (
    next_value,
    previous_value,
    with_running_aggregates,
)
from funnelhouse.sources.scratch import materialize

_CHANNELS_PER_TASK = 256
_STEP = ("channel_cdm", "after")
_COUNTS = ("visits", "starts", "wins")
_REMOVAL_EFFECTS_SCHEMA = (
    "channel_cdm string, base_probability double, probability_without double"
)


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the conversion (installation) probability with and without each channel.

    A journey is one person's channels in time order. Channels come from the master tables, so the
    size of the transition table does not grow with the number of leads.
    """
    staging = Staging.over(spark, source_dir)
    touches = materialize(
        staging.call_center.attributable_leads.filter("dh_campaign_entry IS NOT NULL")
        .select("id_easy_code", "dh_campaign_entry", "channel_cdm")
        .distinct()
    )
    converted_contacts = (
        staging.state("id_easy_code", "is_installed")
        .filter("is_installed")
        .select(parse_id("id_easy_code").alias("id_easy_code"), lit(True).alias("won"))
        .distinct()
    )
    return (
        touches.groupBy("channel_cdm")
        .agg(count_distinct("id_easy_code").alias("journeys"))
        .join(
            _compute_removal_effects(
                materialize(_count_transitions(touches, converted_contacts))
            ),
            "channel_cdm",
        )
    )


def _count_transitions(touches: DataFrame, converted_contacts: DataFrame) -> DataFrame:
    """Count visits, journey starts and conversions per channel and next channel, if any."""
    transitions = with_running_aggregates(
        touches,
        ["id_easy_code"],
        ["dh_campaign_entry", "channel_cdm"],
        before=previous_value("channel_cdm"),
        after=next_value("channel_cdm"),
    )
    # Only a journey's last touch needs the outcome, so null out the join key on all other rows.
    last_touch_key = expr("if(after IS NULL, id_easy_code, NULL) AS id_easy_code")
    return (
        transitions.groupBy("channel_cdm", "after", last_touch_key)
        .agg(count("*").alias("visits"), expr("count_if(before IS NULL) AS starts"))
        .join(converted_contacts, "id_easy_code", "left")
        .groupBy("channel_cdm", "after")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("starts").alias("starts"),
            count("won").alias("wins"),
        )
    )


def _compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Solve the absorbing chain from its sparse transition table, splitting channels across tasks.

    Removing a channel loses exactly the journeys that reach it and then convert (Kemeny and Snell
    1960). Its hitting probability is its visits per journey divided by the expected visits once it
    is reached. Each channel's inflow equals its outflow, so scaling by the square roots of the
    visit counts makes the chain suitable for `solve_fixed_point`.
    """
    num_tasks = (
        math.ceil(
            transitions.select("channel_cdm").distinct().count() / _CHANNELS_PER_TASK
        )
        or 1
    )

    def solve_channel_batch(table: pa.Table) -> pa.Table:
        channels = pc.unique(table["channel_cdm"]).sort()
        src, dst = (
            pc.index_in(table[c], channels).fill_null(-1).to_numpy() for c in _STEP
        )
        visits, starts, conversions = (
            np.bincount(src, table[c].to_numpy()) for c in _COUNTS
        )
        scale, has_next = np.sqrt(visits), dst >= 0
        weights = table["visits"].to_numpy() / (scale[src] * scale[dst])
        solve_for = partial(
            solve_fixed_point, src[has_next], dst[has_next], weights[has_next]
        )

        batch_indices = np.arange(table["task"][0].as_py(), len(channels), num_tasks)
        conversion_probs = (solve_for(conversions / scale) / scale)[batch_indices]
        expected_visits = np.array(
            [solve_for(np.arange(len(channels)) == i)[i] for i in batch_indices]
        )
        remaining_conversions = np.maximum(
            conversions.sum()
            - visits[batch_indices] / expected_visits * conversion_probs,
            0,
        )
        return pa.table(
            {
                "channel_cdm": channels.take(batch_indices),
                "base_probability": np.full(
                    len(batch_indices), conversions.sum() / starts.sum()
                ),
                "probability_without": remaining_conversions / starts.sum(),
            }
        )

    return (
        transitions.withColumn("task", explode(sequence(lit(0), lit(num_tasks - 1))))
        .repartition(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(solve_channel_batch, _REMOVAL_EFFECTS_SCHEMA)
    )
