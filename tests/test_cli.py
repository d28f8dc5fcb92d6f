"""The command line runs the whole jobs against the active session."""

from __future__ import annotations

import os

import pytest

from quarry.__main__ import main
from tests.conftest import data_dir


def test_ip_export_and_district_report_from_the_command_line(spark, scratch):
    out = os.path.join(scratch, "ips")
    main(["ip-export", os.path.join(data_dir("odd"), "ip_numbers.parquet"), out])
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1
    with pytest.raises(Exception):
        main(["ip-export", os.path.join(data_dir("odd"), "ip_numbers.parquet"), out])

    inc, codes = os.path.join(scratch, "inc"), os.path.join(scratch, "codes")
    spark.read.parquet(data_dir("odd") + "/incidents.parquet").write.option("header", True).csv(inc)
    spark.read.parquet(data_dir("odd") + "/offense_codes.parquet").write.option("header", True).csv(codes)
    report = os.path.join(scratch, "report")
    main(["district-report", inc, codes, report, "--fan-out"])
    assert len([p for p in os.listdir(report) if p.startswith("part-")]) == 1
