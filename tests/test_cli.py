"""The command-line runner finds every plan and runs one."""

from playlytics.__main__ import main


def test_main_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    main(["top_titles", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == 10
