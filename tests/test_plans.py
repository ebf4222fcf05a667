"""Plan shape: filters and column pruning reach the Parquet scans; the diff stays in the JVM."""

from rostersync import jobs


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cutoff_and_pruning_reach_the_scans(spark, sf001):
    plan = _plan(jobs.published_rows(spark, sf001))
    assert "GreaterThanOrEqual(show_date," in plan
    assert "ReadSchema: struct<member_id:bigint>" in plan


def test_hot_codes_reads_one_column(spark, sf001):
    assert "ReadSchema: struct<reference_code:string>" in _plan(jobs.hot_codes(spark, sf001))


def test_diff_runs_without_python_workers(spark, sf001):
    plan = _plan(jobs.classify_changes(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_period_filter_reaches_the_listing_scan(spark, sf001):
    plan = _plan(jobs.select_period(spark, sf001))
    assert "EqualTo(year,2025)" in plan and "EqualTo(month,3)" in plan


def test_listing_bodies_are_dealt_out_before_they_are_parsed(spark, sf001):
    plan = _plan(jobs.scan_listings(spark, sf001))
    assert plan.index("Generate") < plan.index("Exchange hashpartitioning(batch_id")
