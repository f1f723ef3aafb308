"""Tests for the CLI commands, run in deployment order."""

import pytest

from matinee import cli
from matinee.settings import Settings


@pytest.fixture
def run(spark, data_root, tmp_path):
    def run_cli(*args):
        cli.main(
            [
                *args,
                "--data",
                str(data_root / "sf0.001"),
                "--out",
                str(tmp_path / "out"),
            ]
        )

    return run_cli


def test_rejects_unknown_settings(tmp_path):
    (tmp_path / "settings.toml").write_text("[splitt]\ntrain = 1\n")
    with pytest.raises(ValueError, match="splitt"):
        Settings.from_toml(tmp_path / "settings.toml")
