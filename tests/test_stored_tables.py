"""Reports reuse a stored customer table exactly as long as its input stays the same."""

import shutil

import pytest

from clvspark import jobs


@pytest.fixture()
def builds(monkeypatch):
    """Counts how often the historical table is built."""
    made = []
    build = jobs.historical.historical_clv
    monkeypatch.setattr(jobs.historical, "historical_clv", lambda *args, **named: made.append(1) or build(*args, **named))
    return made


def test_reports_reuse_the_table_until_the_lines_change(spark, data_root, out_dir, builds):
    shutil.copytree(f"{data_root}/sf0.001", f"{out_dir}/data", dirs_exist_ok=True, copy_function=shutil.copyfile)
    data = f"{out_dir}/data"
    top = jobs.top_customers_by_cltv(spark, data).collect()
    assert len(builds) == 1
    assert jobs.top_customers_by_cltv(spark, data).collect() == top
    ranked = jobs.rank_customers_by_cltv(spark, data).collect()
    assert len(builds) == 1 and {r.customer_id for r in top} == {r.customer_id for r in ranked if r["rank"] <= 5}
    best = top[0].customer_id
    fewer = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet").where(f"customer_id <> {best}")
    fewer.toPandas().to_parquet(f"{data}/invoice_lines.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(data)
    changed = jobs.top_customers_by_cltv(spark, data).collect()
    assert len(builds) == 2 and best not in {r.customer_id for r in changed}


def test_a_changed_setting_makes_a_new_table(spark, data_root, builds, monkeypatch):
    folder = f"{data_root}/sf0.001"
    jobs.bottom_customers_by_cltv(spark, folder)
    before = len(builds)
    jobs.historical_clv_segment_report(spark, folder)
    assert len(builds) == before
    monkeypatch.setattr(jobs, "ANALYSIS_DATE", jobs.ANALYSIS_DATE.replace(year=2012))
    jobs.historical_clv_segment_report(spark, folder)
    assert len(builds) == before + 1
