import pytest

from fleetlens.__main__ import main, resolve
from fleetlens.plans import reports


def test_resolve_names_a_plan_function():
    assert resolve("reports.alert_summary") is reports.alert_summary
    with pytest.raises(SystemExit):
        resolve("alert_summary")
    with pytest.raises(SystemExit):
        resolve("reports.no_such_job")


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    main(["reports.volume_by_region", f"{data_root}/sf0.001", "--out", f"{scratch}/vol"])
    assert spark.read.parquet(f"{scratch}/vol").count() >= 1
