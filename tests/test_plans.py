"""Shapes of the physical plans: pushdown, pruning, one parse, broadcast dimensions."""

import pytest

from topup.plans import recharge, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_kpi_scan_is_pruned_and_filtered(spark, folder):
    p = plan(recharge.kpi_daily(spark, folder))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,recharge)]" in p
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in p


@pytest.mark.parametrize("query", ["kpi_daily", "kpi_all_grains", "rank_province_days",
                                   "kpi_consistency_check", "intake_reconciliation"])
def test_each_message_is_parsed_once_without_python(spark, folder, query):
    p = plan(getattr(recharge, query)(spark, folder))
    assert p.count("from_json(") == 1
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "SortAggregate" not in p


def test_all_grains_is_one_aggregation_over_one_scan(spark, folder):
    p = plan(recharge.kpi_all_grains(spark, folder))
    assert p.count("Scan parquet") == 2
    assert p.count("Expand") == 1


@pytest.mark.parametrize("query", ["province_orders", "kpi_province_daily", "province_join"])
def test_dimension_is_broadcast(spark, folder, query):
    p = plan(getattr(recharge, query)(spark, folder))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p


def test_word_count_stays_in_the_jvm(spark, folder):
    p = plan(text.word_count(spark, folder))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "partial_count" in p
