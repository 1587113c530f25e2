"""Physical plans: where Python runs, what shuffles, what reaches the scan."""

import pytest

from seqmatch.operators import matching, panel as panel_ops
from seqmatch.plans.workspace import Workspace
from seqmatch.sources.staging import read_staged, stage_samples, write_staged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def members():
    return panel_ops.PanelMembers(("a", "b"), ("ACGTACGT", "TTTTACGT"))


@pytest.fixture(scope="module")
def samples(spark):
    rows = [(f"s{i}", "ACGTACGA" if i % 2 else "TTTTACGA") for i in range(40)]
    return spark.createDataFrame(rows, "sample_id string, sequence string")


def test_python_runs_once_after_the_spread(samples, members):
    spread = samples.repartition(4, "sample_id")
    plan = _plan(matching.pairs(matching.with_panel_scores(spread, members)))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")  # printed top-down: Python above the shuffle


def test_builtin_path_stays_in_the_jvm(samples, members):
    plan = _plan(matching.classify(matching.with_panel_scores(samples, members, method="builtin")))
    assert "Python" not in plan and "Exchange" not in plan


def test_classification_needs_no_shuffle(samples, members):
    plan = _plan(matching.classify(matching.with_panel_scores(samples, members)))
    assert "Exchange" not in plan


def test_closest_sample_combines_map_side(samples, members):
    plan = _plan(matching.closest_sample(matching.pairs(matching.with_panel_scores(samples, members))))
    assert "partial_min" in plan


def test_top_samples_limits_before_the_shuffle(samples, members):
    plan = _plan(matching.top_samples(matching.pairs(matching.with_panel_scores(samples, members)), 3))
    assert "WindowGroupLimit" in plan


def test_staging_reduces_map_side(spark):
    df = spark.createDataFrame([("in/a.fa", None, ">a\nAC")], "file_path string, arrived_at timestamp, content string")
    plan = _plan(stage_samples(df))
    assert plan.count("partial_max_by") >= 2


def test_staging_shuffles_text_once(spark):
    df = spark.createDataFrame([("in/a.fa", None, ">a\nAC")], "file_path string, arrived_at timestamp, content string")
    staged = stage_samples(df)
    pending, shuffled = [staged._jdf.queryExecution().executedPlan().initialPlan()], []
    while pending:
        node = pending.pop()
        if node.nodeName() == "Exchange":
            shuffled.append(node.output().mkString(","))
        children = node.children()
        pending += [children.apply(i) for i in range(children.size())]
    assert sum("first" in columns or "sequence" in columns or "content" in columns for columns in shuffled) == 1
    assert len(shuffled) >= 3


def test_id_lookup_reaches_the_scan(spark, samples):
    path = Workspace(spark, "/unused", "plan-test").table("staged")
    df = spark.createDataFrame([("in/007.fa", None, ">x\nAC")], "file_path string, arrived_at timestamp, content string")
    write_staged(stage_samples(df), path)
    plan = _plan(read_staged(spark, path, ["007"]))
    assert "PushedFilters: [IsNotNull(seq_id), In(seq_id, [007])]" in plan or "EqualTo(seq_id,007)" in plan


def test_panel_join_is_broadcast(spark, samples, members):
    panel = spark.createDataFrame([("a", "early", None)], "ref_id string, label string, collected_on date")
    plan = _plan(matching.strain_calls(matching.with_panel_scores(samples, members), panel))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
