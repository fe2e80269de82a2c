"""Test the command-line interface."""

import pytest

from basketwise import cli
from basketwise.sources.versions import read_published
from tests.compare import rows
from tests.shops import make_purchase, write_shop


def test_passes_options_to_job_and_publishes_result(spark, tmp_path, capsys):
    purchases = [
        make_purchase(1, "A", "2024-03-01"),
        make_purchase(1, "B", "2024-03-02"),
    ]
    data_dir = write_shop(tmp_path / "data", purchases=purchases)
    options = ["--output", str(tmp_path), "--after", "2024-02-01", "--min-support", "1"]
    cli.main(["copurchase_pairs", "--data", data_dir, *options])
    assert rows(read_published(spark, f"{tmp_path}/results/copurchase_pairs")) == [
        ("A", "B", 1)
    ]
    assert "support" in capsys.readouterr().out


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.get_plan_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--data" in capsys.readouterr().out
