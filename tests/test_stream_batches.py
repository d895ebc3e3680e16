"""Tests that the fact stream rebalances subsequent micro-batches across partitions."""

from functools import partial
from unittest.mock import patch

from funnelhouse.plans.facts import STATE_FACT
from funnelhouse.sources.schemas import EVENTS
from funnelhouse.streaming import prospects
from funnelhouse.streaming.replay import ONE_RESTART, replay
from tests.builders import make_event, prospect
from tests.comparison import collect_by_key


def test_subsequent_batch_is_rebalanced_before_parsing(spark, sources):
    late_event = make_event("booked", 1, "2024-11-01", loaded="20241101000000")
    source_dir = sources(opportunity_events=[prospect(1), late_event])
    job = partial(prospects.maintain_fact, source_dir=source_dir, fact=STATE_FACT)
    with patch.object(
        prospects, "parse_events", wraps=prospects.parse_events
    ) as parse_spy:
        output_dir = replay(spark, source_dir, [EVENTS], job, ONE_RESTART)
    plans = [
        call.args[0]._jdf.queryExecution().analyzed()
        for call in parse_spy.call_args_list
    ]
    assert ["RebalancePartitions" in plan.toString() for plan in plans] == [False, True]
    fact_df = prospects.get_prospect_table(spark, output_dir, STATE_FACT.name).read()
    assert collect_by_key(fact_df, "id_prospect", "prospect_status") == {1: "BOOKED"}
