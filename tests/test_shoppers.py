"""Visits keep their events and steps in order, however odd or often the rows come."""

from pulseboard.plans.shoppers import visits
from pulseboard.sources.streams import BEHAVIOR_SCHEMA

# Made-up events: (user, item, category, behavior, epoch second).
EVENTS = [
    # A cart before the first view does not count; the next one, in the second of the view, does.
    (1, 5, 1, "cart", 3600), (1, 5, 1, "pv", 3700), (1, 5, 1, "cart", 3700), (1, 5, 1, "buy", 3650),
    # The visit goes on past a border between stretches, where any cart follows the view.
    (1, 6, 1, "cart", 5410), (1, 6, 1, "pv", 5420), (1, 6, 1, "buy", 5430),
    # Exactly half an hour later a new visit starts; its only cart comes too early.
    (1, 7, 1, "cart", 7230), (1, 7, 1, "pv", 7231), (1, 7, 1, "buy", 7232),
    # Delivered twice, also with nulls; rows that differ in one column are different events.
    (2, 5, None, None, -10), (2, 5, None, None, -10), (2, 5, 1, None, -10), (2, 5, None, "PV", -10), (2, 5, None, "", -10),
    (None, 5, 1, "pv", 100), (None, 5, 1, "pv", 100), (None, None, 1, "pv", 100), (None, 5, 1, "cart", 101),
    (3, 5, 1, "pv", None), (4, 5, 1, "pv", 2**63 - 1), (4, 5, 1, "pv", -(2**63)),
]


def test_visits_of_odd_and_repeated_events(spark):
    events = spark.createDataFrame(EVENTS, BEHAVIOR_SCHEMA)
    found = {tuple(r) for r in visits(events.unionByName(events.limit(5))).collect()}
    assert found == {
        (1, 3600, 5430, 7, True, True, True),
        (1, 7230, 7232, 3, True, False, False),
        (2, -10, -10, 4, False, False, False),
        (None, 100, 101, 3, True, True, False),
        (4, 2**63 - 1, 2**63 - 1, 1, True, False, False),
        (4, -(2**63), -(2**63), 1, True, False, False),
    }


def test_visits_hold_no_sets_and_move_events_once(spark):
    plan = visits(spark.createDataFrame(EVENTS, BEHAVIOR_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    # Sets make Spark sort whole tasks of wide rows; one exchange is for events, one for their sums.
    assert "ObjectHashAggregate" not in plan and plan.count("Exchange hashpartitioning") == 2
