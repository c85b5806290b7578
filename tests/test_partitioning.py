"""Results must not depend on how the data is split into partitions."""

from martlake.plans.etl import run_cleaning_load
from martlake.sources.tables import read_input
from tests.conftest import data_dir


def _load(spark, folder):
    d = data_dir()
    return run_cleaning_load(
        spark, read_input(spark, d, "raw_customers"), read_input(spark, d, "raw_products"),
        read_input(spark, d, "raw_sales"), read_input(spark, d, "stored_customers"), folder,
    )


def test_cleaning_load_is_partition_independent(spark, tmp_path):
    base = _load(spark, str(tmp_path / "a"))
    keys = {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        other = _load(spark, str(tmp_path / "b"))
        for name in ["customers", "customer_key_map", "products", "orders", "order_items", "report"]:
            a, b = getattr(base, name), getattr(other, name)
            assert sorted(a.collect()) == sorted(b.collect()), name
        cols = ["order_item_id", "order_id", "transaction_id", "source_file", "line_number"]
        assert sorted(base.sales_lines.select(cols).collect()) == sorted(other.sales_lines.select(cols).collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
