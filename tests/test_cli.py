from marketlens.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = available_jobs()
    assert {"sales_by_seller", "clean_tables", "audit_order_inserts_stream"} <= set(names)


def test_cli_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "late")
    assert main(["most_delayed_orders", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() <= 10


def test_cli_passes_a_period(spark, sf0001, tmp_path):
    out = str(tmp_path / "orders")
    assert main(["orders_in_period", sf0001, "--start", "2017-06-01", "--end", "2017-06-30",
                 "--output", out]) == 0
    got = spark.read.parquet(out)
    assert got.where("order_purchase_timestamp < '2017-06-01' OR order_purchase_timestamp > '2017-06-30'").count() == 0
