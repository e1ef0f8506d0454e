from pathlib import Path

import pytest

from shiplag.cli import main
from shiplag.schemas import SHOP_EXPORT_SCHEMAS
from shiplag.settings import DEFAULT_GRID
from shiplag.sources.csv import write_csv
from shiplag.sources.tables import load_table
from tests.support import data_dir

SETTINGS_TOML = """
deployment = "shop"
batch_size = 300

[quality]
max_missing_ratio = 0.5

[search]
folds = 2

[search.grid.decision_tree]
max_depth = [3]
class_weight = ["none", "balanced"]
"""


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name in [*SHOP_EXPORT_SCHEMAS, "scoring_requests"]:
        write_csv(
            load_table(spark, data_dir("sf0.001"), name), f"{input_dir}/{name}.csv"
        )
    (input_dir / "settings.toml").write_text(SETTINGS_TOML)
    return input_dir


@pytest.fixture
def run(inputs, tmp_path):
    return lambda command, *args: main(
        [
            command,
            str(tmp_path),
            *map(str, args),
            "--settings",
            str(inputs / "settings.toml"),
        ]
    )


def test_commands_fail_with_message_when_input_is_missing(run, inputs, capsys):
    for command in (
        ["update"],
        ["explore"],
        ["export"],
        ["score", inputs / "scoring_requests.csv"],
    ):
        assert run(*command) == 1
        assert "shiplag: No " in capsys.readouterr().err


def test_readme_library_example_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(DEFAULT_GRID, "decision_tree", {"max_depth": [2]})
    load_table(spark, data_dir("sf0.001"), "order_feed").write.parquet(
        f"{tmp_path}/feed.parquet"
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = (
        readme.partition("## Using the library")[2]
        .partition("```python")[2]
        .partition("```")[0]
    )
    assert "shop/feed.parquet" in example
    exec(example.replace("shop/", f"{tmp_path}/"), {})
