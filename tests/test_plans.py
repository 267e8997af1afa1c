"""Test lineage truncation, iteration, session helpers and physical query plans."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skylag.catalog import discover_queries
from skylag.plans.lineage import checkpoint, iterate, materialize
from skylag.plans.sessions import clone_session, run_concurrently
from skylag.plans.workspace import CHECKPOINT_SETTING, get_checkpoint_dir
from tests.support import collect_tuples


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def mock_unconfigured_session(master, conf):
    """Return a mock session with no checkpoint directory, and a list of the directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_unconfigured_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_falls_back_to_temp_checkpoint_dir_only_in_local_mode():
    assert Path(
        get_checkpoint_dir(mock_unconfigured_session("local[2]", {})[0])
    ).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_unconfigured_session("yarn", {})[0])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_is_reliable_and_truncates_lineage(spark):
    checkpointed_df = checkpoint(spark.range(10).groupBy("id").count()).frame
    lineage = checkpointed_df.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_broadcast_eligibility_depends_on_measured_size(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert checkpoint(spark.range(2).selectExpr("repeat('x', 10) AS text")).is_small
    assert not checkpoint(
        spark.range(2).selectExpr("repeat('x', 1000) AS text")
    ).is_small
    assert not checkpoint(spark.range(1000)).is_small


@pytest.mark.parametrize("steps", [0, 4, 5])
def test_iterate_runs_exactly_max_steps(spark, steps):
    result = iterate(
        spark.range(1), lambda state: state.selectExpr("id + 1 id"), max_steps=steps
    )
    assert collect_tuples(result.frame) == [(steps,)]


def test_iterate_requires_termination_condition(spark):
    with pytest.raises(ValueError):
        iterate(spark.range(1), lambda state: state)


def test_cloned_session_inherits_config_and_isolates_overrides(spark, setting):
    setting("spark.sql.shuffle.partitions", "5")
    cloned_session = clone_session(spark, {"spark.sql.ansi.enabled": "false"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert cloned_session.conf.get("spark.sql.ansi.enabled") == "false"
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"fine": spark.range(3).count, "failing": lambda: 1 / 0}
        )


def test_airport_query_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        discover_queries()["sfo_monthly_arrival_delay"](spark, sample_dir), capsys
    )
    assert "EqualTo(dest,SFO)" in plan
    assert (
        "struct<month:string,uniquecarrier:string,arrdelay:string,dest:string>" in plan
    )


def test_route_query_pushes_down_filters_and_plans_limit_as_top_k(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        discover_queries()["sfo_most_delayed_routes"](spark, sample_dir), capsys
    )
    assert "EqualTo(year,2008)" in plan and "EqualTo(origin,SFO)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name", ["late_arrival_details", "graph_flight_edges", "typed_flights"]
)
def test_extracts_avoid_shuffles_and_python_udfs(spark, sample_dir, capsys, name):
    plan = get_query_plan(discover_queries()[name](spark, sample_dir), capsys)
    assert " Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["hub_connection_counts", "carrier_delay_against_rivals"]
)
def test_within_group_comparisons_avoid_joins(spark, sample_dir, capsys, name):
    assert "Join" not in get_query_plan(
        discover_queries()[name](spark, sample_dir), capsys
    )


def test_lookups_are_not_broadcast_when_too_large(
    spark, sample_dir, capsys, without_broadcast
):
    plan = get_query_plan(
        discover_queries()["late_arrival_details"](spark, sample_dir), capsys
    )
    assert "Broadcast" not in plan and "Cartesian" not in plan
