"""The command-line entry."""

from __future__ import annotations

from tickwise.__main__ import batch_jobs, main


def test_lists_every_batch_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert listed == sorted(batch_jobs())
    assert "hourly_performance" in listed and "quality_report" in listed


def test_run_writes_the_whole_result(spark, data_root, scratch):
    output = f"{scratch}/symbols"
    assert main(["run", "symbols", str(data_root / "sf0.001"), "--output", output]) == 0
    written = spark.read.parquet(output)
    expected = spark.read.parquet(str(data_root / "sf0.001" / "landed_trades.parquet")) \
        .select("symbol").distinct()
    assert written.count() == expected.count()
