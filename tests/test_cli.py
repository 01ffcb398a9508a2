"""The command line runs a job and writes its result to a new folder."""

import os

from shopstream.__main__ import jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed_with_a_description():
    listed = jobs()
    assert len(listed) >= 70
    assert all((fn.__doc__ or "").strip() for fn in listed.values())


def test_run_job_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "gmv")
    assert main(["dashboard_gmv", data_dir("sf0.001"), out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].gmv is not None
