"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from docketflow import cli
from docketflow.plans import api, deliveries, feeds, portal, progress

QUERIES = [
    query for query in cli.discover_commands().values() if ".plans." in query.__module__
]


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("query", QUERIES)
def test_queries_avoid_cartesian_joins_and_row_at_a_time_udfs(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert nodes(plan, "ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "query",
    [
        feeds.unwrap_envelope,
        feeds.classify_polls,
        feeds.poll_churn,
        progress.nonempty_keys,
        progress.pending_records,
        api.api_operations,
    ],
)
def test_json_is_parsed_once_per_row(plan_of, query):
    plan = plan_of(query)
    # Exclude the lambda: it is a per-item fallback that only runs if the full body fails to parse.
    assert plan.count("parseJson(") - plan.count("parseJson(lambda") == 1


@pytest.mark.parametrize(
    "query",
    [
        feeds.feed_health,
        feeds.poll_outages,
        deliveries.relay_summary,
        portal.run_outcomes,
    ],
)
def test_status_only_queries_prune_body_column(plan_of, query):
    assert "body" not in plan_of(query)


def test_status_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(status,400)" in plan_of(deliveries.error_messages)


def test_audit_sample_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(deliveries.audit_sample))
