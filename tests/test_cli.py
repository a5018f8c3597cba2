import pytest

from feedline.__main__ import main
from feedline.sources.key_value import read_written_lines


def test_list_and_run(spark, data_dir, capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "token_count" in names and "all_reports" in names
    main(["run", "gold_titles", f"{data_dir}/sf0.001", "--show", "3"])
    assert "title" in capsys.readouterr().out


def test_write_sorted_text(spark, data_dir, tmp_path):
    out = str(tmp_path / "years")
    main(["write", "min_temperature_by_year", f"{data_dir}/sf0.01", out, "--key", "year", "--value", "min_temperature"])
    lines = [r.line for r in read_written_lines(spark, out).orderBy("pos").collect()]
    years = [line.split("\t")[0] for line in lines]
    assert years == sorted(years) and len(lines) > 0


def test_on_error_only_for_reports_that_have_it(spark, data_dir):
    with pytest.raises(SystemExit):
        main(["run", "token_count", f"{data_dir}/sf0.001", "--on-error", "fail"])
