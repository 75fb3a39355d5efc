"""Tests for CLI argument parsing and help output."""

import pandas as pd
import pytest

from ebbwatch.cli import build_parser, find_jobs, build_job_kwargs, main


def parse_options(command):
    return build_job_kwargs(build_parser().parse_args(command.split()))


def test_parses_list_and_mapping_options():
    assert parse_options("trigger_threshold_grid data --psi-thresholds 0.3 0.4")[
        "psi_thresholds"
    ] == [0.3, 0.4]
    assert parse_options("survival_what_if data --profile-b mou=10,months=2")[
        "profile_b"
    ] == {"mou": 10, "months": 2}


def test_every_job_has_help(capsys):
    parser = build_parser()
    for job_name in find_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out
        assert job_name in parser.format_help()
