"""Test that layered tables match a reference dictionary across upserts, deletes, compactions and interruptions."""

from pathlib import Path
from random import Random

import pytest

from epibrief.sources.layers import LayeredTable
from epibrief.sources.store import StoredTable
from tests.support import Stopped, assert_same_rows, make_df

pytestmark = pytest.mark.side_by_side

SCHEMA = "key bigint, value bigint, part int"


def make_layered_table(spark, base_dir: Path) -> LayeredTable:
    return LayeredTable(
        spark, f"{base_dir}/table", SCHEMA, ["key"], partition_by="part", max_layers=3
    )


def make_changes_df(spark, changes: dict[int, int | None]):
    """Build a change batch in which a value of None marks the key as deleted."""
    rows = [(key, value, key // 100, value is None) for key, value in changes.items()]
    return make_df(spark, f"{SCHEMA}, is_deleted boolean", rows)


def sizes(table: LayeredTable) -> dict[str, list[int]]:
    return {
        partition: list(layers.values())
        for partition, layers in table.partitions().items()
    }


def test_random_changes_and_compactions(spark, tmp_path):
    table, expected, rng = make_layered_table(spark, tmp_path), {}, Random(0)
    assert table.read().collect() == []
    for batch_id, batch_size in enumerate([150, 12, 12, 3, 40, 150]):
        batch = {
            key: rng.choice([batch_id, batch_id, None])
            for key in rng.sample(range(200), batch_size)
        }
        table.apply(make_changes_df(spark, batch))
        table.compact()
        expected |= batch
        assert_same_rows(
            table.read().drop("part"),
            [row for row in expected.items() if row[1] is not None],
        )
        assert max(map(len, sizes(table).values())) <= 3


def test_compaction_merges_small_layers_and_retains_tombstones_until_base_layer_is_merged(
    spark, tmp_path
):
    table = make_layered_table(spark, tmp_path)
    for batch in (dict.fromkeys(range(101), 0), {1: None}, {2: 5}, {2: 6, 100: None}):
        table.apply(make_changes_df(spark, batch))
    assert sizes(table) == {"0": [100, 1, 1, 1], "1": [1, 1]}
    table.compact()
    assert sizes(table) == {"0": [100, 2]}
    assert_same_rows(table.read().filter("key < 3"), [(0, 0, 0), (2, 6, 0)])
    table.compact(fully=True)
    assert sizes(table) == {"0": [99]}


@pytest.mark.parametrize("finished", [False, True])
def test_interrupted_compaction_preserves_data_and_does_not_supersede_active_layers(
    spark, tmp_path, stop_at_write, finished
):
    table = make_layered_table(spark, tmp_path)
    table.apply(make_changes_df(spark, {1: 1, 101: 1, 102: 1}), notes={"load": 1})
    table.apply(make_changes_df(spark, {1: 2, 101: 2}), notes={"load": 2})
    stop_at_write(tmp_path, 1, finished)
    with pytest.raises(Stopped):
        table.compact()

    result_df = make_layered_table(spark, tmp_path).read()
    assert_same_rows(result_df.drop("part"), [(1, 2), (101, 2), (102, 1)])
    superseded_paths = [
        path.removeprefix("file:")
        for path in StoredTable(spark, f"{tmp_path}/table").superseded()
    ]
    assert len(superseded_paths) == 2 * finished and not any(
        path in file for path in superseded_paths for file in result_df.inputFiles()
    )
    assert table.notes()["load"] == 2
