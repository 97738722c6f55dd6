import pytest

from eventlens.__main__ import available, main


def test_lists_every_job_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available())
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_into_a_folder(spark, data_dir, tmp_path):
    out = tmp_path / "mix"
    main(["run", "event_mix", "--root", f"{data_dir}/sf0.001", "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 3


def test_passes_parameters(spark, data_dir, tmp_path):
    out = tmp_path / "pages"
    main(["run", "top_pages", "--root", f"{data_dir}/sf0.001", "--out", str(out), "--param", "n=3"])
    assert spark.read.parquet(str(out)).count() == 3


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--root", "/nowhere"])
