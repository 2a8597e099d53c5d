"""Tests for incremental state updates across batches, including replays and compaction."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tastemill.jobs import profiling
from tastemill.sources import changing_tables
from tastemill.sources.changing_tables import UpsertLog, format_version_name
from tastemill.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import write_listen_logs, collect_sorted_rows

BASE_PAIRS = [
    *brute_force.make_skewed_pairs(6),
    ("fan", "rarity", 1),
    ("fan", "b-side", 1),
]
FIRST_BATCH = [
    ("newcomer", "s60", 1),
    ("u3", "debut", 2),
    ("loner", "b-side", 1),
    BASE_PAIRS[0],
]
SECOND_BATCH = [
    ("latecomer", "debut", 1),
    ("latecomer", "encore", 1),
    ("u5", "s61", 1),
    FIRST_BATCH[0],
]


@pytest.fixture
def deliveries(spark, tmp_path):
    """Return data directories for the first batch, the second batch, and a reordered replay of the second."""
    return [
        write_listen_logs(tmp_path / str(i), BASE_PAIRS, batch)
        for i, batch in enumerate([FIRST_BATCH, SECOND_BATCH, SECOND_BATCH[::-1]])
    ]


def unweighted(pairs):
    return sorted({(user, song, 1) for user, song, _ in pairs})


def brute_force_recommendations(pairs):
    return [
        (*row[:2], row[3])
        for row in brute_force.compute_neighborhood_lists(
            unweighted(pairs), "user_cf", 30, 20
        )
    ]


def test_replayed_batch_is_not_double_counted(spark, deliveries, workspace):
    *_, after_second, after_replay = (
        collect_sorted_rows(
            profiling.approx_song_listeners(spark, data_dir, workspace.folder)
        )
        for data_dir in deliveries
    )
    plays, listeners = (
        Counter(pair[1] for pair in transform(BASE_PAIRS + FIRST_BATCH + SECOND_BATCH))
        for transform in (list, unweighted)
    )
    assert (
        after_second
        == after_replay
        == sorted((song, plays[song], listeners[song]) for song in plays)
    )


def test_compaction_limits_directories_scanned_and_preserves_history(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(changing_tables, "LOOSE_ENTRIES", 3)
    table = UpsertLog(workspace, "key int, value int, batch string", "key")
    for version in range(8):
        table.add(
            format_version_name(version),
            create_local_dataframe(
                spark,
                [(version % 5, version, format_version_name(version))],
                table.schema,
            ),
        )
        table.compact()
    assert collect_sorted_rows(table.read(), "value") == [(3,), (4,), (5,), (6,), (7,)]
    assert collect_sorted_rows(table.read(before=format_version_name(5)), "value") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
