"""Test the command-line interface."""

import pytest

from linkweave import cli


def test_options_match_job_parameters():
    options = cli.parse_args(
        ["link_graph_job", "dump", "--workspace", "out", "--top", "3", "--resume"]
    )
    assert (options.input_root, options.workspace, options.top) == ("dump", "out", 3)
    assert (options.resume, options.snapshot_interval) == (True, 3)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["--help"])
    assert set(cli.get_all_jobs()) <= set(capsys.readouterr().out.split())
