"""Physical plan checks: no Python in the hot path, filters and partitions pruned at the scan."""

import pytest

from martlake import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_udfs(spark):
    d = data_dir()
    for name in ["customer_purchase_history", "category_sales", "monthly_sales_trend", "top_products",
                 "quarter_category_revenue", "rollup_date_hierarchy", "catalog_avg_rating", "market_basket_pairs",
                 "standardize_dates", "standardize_phones", "standardize_categories", "dedup_exact_sales"]:
        p = plan(getattr(jobs, name)(spark, d))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p, name


def test_year_report_prunes_fact_partitions(spark):
    df = jobs.monthly_drilldown(spark, data_dir())
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in p and "202401" in p


def test_catalog_filter_pushes_predicate_and_prunes_columns(spark):
    p = plan(jobs.catalog_filter(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(category), IsNotNull(price), EqualTo(category,Electronics)" in p
    assert "ReadSchema: struct<product_id:string,name:string,category:string,price:decimal(10,2),stock:int>" in p


def test_cleaning_load_has_no_python_in_plan(spark):
    from martlake.operators.loads import tag_sales
    from martlake.sources.tables import read_input

    raw = read_input(spark, data_dir(), "raw_sales")
    cmap = spark.createDataFrame([("C1", 1)], "source_customer_id string, customer_id long")
    pmap = spark.createDataFrame([("P1", 1)], "source_product_id string, product_id long")
    p = tag_sales(raw, cmap, pmap)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in p
    # the first-copy aggregation is hash-based on the numeric file position
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_version_revenue_merges_the_versions_of_each_month(spark):
    assert "SortMergeJoin" in plan(jobs.product_version_revenue(spark, data_dir()))


def test_discounts_merge_the_versions_of_each_month(spark):
    assert "SortMergeJoin" in plan(jobs.discount_analysis(spark, data_dir()))


def test_discounts_broadcast_no_versions(spark):
    assert "BroadcastHashJoin" not in plan(jobs.discount_analysis(spark, data_dir()))


def test_point_in_time_broadcasts_no_versions(spark):
    assert "BroadcastHashJoin" not in plan(jobs.scd2_point_in_time(spark, data_dir()))


@pytest.fixture()
def no_sales_load(monkeypatch):
    def fail(*_):
        raise AssertionError("the sales were loaded")

    monkeypatch.setattr(jobs, "cleaning_load", fail)


def test_the_customer_dimension_needs_no_sales(spark, no_sales_load):
    assert jobs.build_dim_customer(spark, data_dir()).count() > 0


def test_merged_customers_need_no_loaded_sales(spark, no_sales_load):
    assert jobs.merge_duplicate_customers(spark, data_dir()).count() > 0
