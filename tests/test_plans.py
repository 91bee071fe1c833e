"""Physical plans: no Python in the flagship, one scan per table, pushed filters,
bounded broadcasts and partial aggregation before shuffles."""

from filingframe.plans import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_scans_each_table_once(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_of(queries.industry_fundamentals(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for python in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert python not in plan
    assert plan.count("num.parquet") == 1
    assert plan.count("sub.parquet") == 1
    assert "StringStartsWith(version,us-gaap)" in plan
    assert "IsNull(segments)" in plan and "EqualTo(form,10-K)" in plan


def test_latest_versions_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(queries.latest_facts(spark, sf001))
    assert "partial_max" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_industry_lookup_is_a_broadcast_hash_join(spark, sf001):
    plan = plan_of(queries.classified_facts(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    plan = plan_of(queries.top_companies(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
