"""The command line lists and runs jobs."""

from biotally import __main__ as cli


def test_runs_a_job(spark, data_dir, scratch, capsys):
    cli.main(["kingdom_counts", str(data_dir / "sf0.001"), "--show", "2", "--save", f"{scratch}/out"])
    assert "plant_count" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/out").count() > 0
