from parlance.__main__ import main


def test_cli_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "mix")
    main(["dashboard.provider_mix", sf001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
