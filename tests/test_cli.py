"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

from starloom.__main__ import job_names, main


def test_list_and_run(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "fact_sales" in listed and "customer_report" in listed
    out = tmp_path / "sales_by_year"
    assert main(["run", "sales_by_year", "--source", sf001, "--out", str(out)]) == 0
    written = spark.read.parquet(str(out))
    assert written.columns == ["order_year", "total_sales", "total_customers", "total_quantity"]
    assert written.count() > 0
