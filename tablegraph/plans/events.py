"""The event graph: events, event types and visits (one per user per day)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.keys import hash_key
from tablegraph.plans.plan import GraphPlan
from tablegraph.plans.specs import NodeSpec, RelSpec

EVENT = NodeSpec("Event", "event_id", ("ts", "value", "props"))
VISIT = NodeSpec("Visit", "visit_id", ("user_id", "visit_day"))
EVENT_TYPE = NodeSpec("EventType", "event_type")
EVENT_AT = RelSpec("Event", "event_id", "AT", "Visit", "visit_id")
EVENT_OF_TYPE = RelSpec("Event", "event_id", "TYPE", "EventType", "event_type")


def with_visit_id(events: DataFrame) -> DataFrame:
    """Add the event date as ``visit_day`` and the ``visit_id`` surrogate key."""
    dated_df = events.withColumn("visit_day", F.col("ts").cast("date"))
    return dated_df.withColumn(VISIT.key, hash_key(*VISIT.properties))


EVENT_PLAN = GraphPlan(
    (EVENT, VISIT, EVENT_TYPE, EVENT_AT, EVENT_OF_TYPE), with_visit_id
)
