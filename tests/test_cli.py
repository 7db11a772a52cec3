"""The command line lists the jobs and runs one, writing its result."""

from regmarket import cli


def test_run_writes_the_result(spark, data_root, scratch):
    result = cli.run(spark, "brand_totals", f"{data_root}/sf0.01", f"{scratch}/out", "csv")
    back = spark.read.option("header", "true").csv(f"{scratch}/out")
    assert back.count() == result.count() > 0


def test_list_prints_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == len(cli.jobs())
