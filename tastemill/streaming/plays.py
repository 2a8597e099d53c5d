"""Streaming consumers for play events: ingestion, daily charts and song neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS, SONG
from tastemill.defaults import TOP_N, NUM_SONG_NEIGHBORS
from tastemill.functions.hashing import in_sample
from tastemill.operators.interactions import HAS_IDS, ROW_OUTCOME
from tastemill.operators.refresh import NeighborIndex
from tastemill.plans.parallel import run_concurrently
from tastemill.plans.ranking import top_k
from tastemill.sources.tables import LISTEN_SCHEMA
from tastemill.sources.workspace import Workspace
from tastemill.streaming.consumer import (
    MicroBatchConsumer,
    deduplicate_new_rows,
    build_range_filter,
)
from tastemill.streaming.replay import REPLAY_BATCHES, replay_table


class PlayIngestionConsumer(MicroBatchConsumer):
    """Appends deduplicated valid plays to ``plays`` with a weight and training flag; invalid rows go to ``quarantine``."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.plays = self.ledger(
            "plays",
            "msno string, song_id string, played_at timestamp_ntz, obs int, in_training boolean",
        )
        self.quarantine = self.ledger("quarantine", f"{LISTEN_SCHEMA}, outcome string")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        outcome_expr = f"coalesce(nullif({ROW_OUTCOME}, 'ok'), if(played_at IS NULL, 'missing_time', 'ok')) AS outcome"
        plays_with_outcome = batch_df.selectExpr("*", outcome_expr)
        valid_plays = plays_with_outcome.filter("outcome = 'ok'").selectExpr(
            "played_at", *PAIR_COLUMNS, "target + 1 AS obs"
        )

        def get_new_plays() -> DataFrame:
            new_plays = deduplicate_new_rows(
                valid_plays, self.plays.read(before=batch_name), valid_plays.columns
            )
            return new_plays.selectExpr("*", f"{in_sample()} AS in_training")

        run_concurrently(
            self.workspace.spark,
            lambda: self.plays.add(batch_name, get_new_plays),
            lambda: self.quarantine.add(
                batch_name, plays_with_outcome.filter("outcome != 'ok'")
            ),
        )

    def result(self) -> DataFrame:
        return self.plays.read()


class DailyChartsConsumer(MicroBatchConsumer):
    """Maintains each day's top ``n`` songs by distinct listeners. Late plays update the chart for their event date."""

    COUNTS = "played_on date, song_id string, users bigint, plays bigint"

    def __init__(self, workspace: Workspace, n: int = TOP_N) -> None:
        super().__init__(workspace)
        self.n = n
        self.listeners = self.ledger(
            "listeners", "played_on date, song_id string, msno string, plays bigint"
        )
        self.increments = self.ledger("increments", self.COUNTS)
        self.charts = self.ledger(
            "charts", f"{self.COUNTS}, rank int, batch string", revised_by="played_on"
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        keys = ["played_on", "song_id", "msno"]
        dated_plays = batch_df.filter(
            f"{HAS_IDS} AND played_at IS NOT NULL"
        ).selectExpr("date(played_at) AS played_on", *PAIR_COLUMNS)
        play_counts = self.listeners.add(
            batch_name, dated_plays.groupBy(*keys).agg(F.expr("count(*) AS plays"))
        )
        date_filter = build_range_filter(play_counts, "played_on")

        new_listeners = play_counts.join(
            self.listeners.read(before=batch_name).filter(date_filter),
            keys,
            "left_anti",
        )
        user_increments = new_listeners.selectExpr(*keys, "1L AS users", "0L AS plays")
        increments = user_increments.unionByName(
            play_counts.selectExpr("*", "0L AS users")
        )
        self.increments.add(batch_name, self._add_up(increments))
        totals = self._add_up(self.increments.read().filter(date_filter))
        charts = top_k(totals, ["played_on"], [F.desc("users"), "song_id"], self.n)
        self.charts.add(batch_name, charts.withColumn("batch", F.lit(batch_name)))

    def result(self) -> DataFrame:
        return self.charts.read().drop("batch")

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("played_on", "song_id").agg(
            F.expr("sum(users) AS users"), F.expr("sum(plays) AS plays")
        )


class SongNeighborsConsumer(MicroBatchConsumer):
    """Maintains song neighbors over all pairs streamed so far. Replays are idempotent because they add no new pairs."""

    def __init__(self, workspace: Workspace, k: int = NUM_SONG_NEIGHBORS) -> None:
        super().__init__(workspace)
        self.index = NeighborIndex(workspace, SONG, k)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self.index.absorb(batch_df)

    def result(self) -> DataFrame:
        return self.index.read()


def stream_ingest_listens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``listens`` into a table that holds every valid play exactly once, however late its duplicates arrive."""
    return _consume_table(
        PlayIngestionConsumer(Workspace.open(spark, output_dir)),
        data_dir,
        "listens",
        batches,
    )


def stream_daily_top_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``listens`` into daily charts of the songs with the most listeners, for cold-start recommendations."""
    return _consume_table(
        DailyChartsConsumer(Workspace.open(spark, output_dir)),
        data_dir,
        "listens",
        batches,
    )


def stream_song_neighbors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``new_listens`` into a song neighbor table with co-listening counts, updated after every batch."""
    return _consume_table(
        SongNeighborsConsumer(Workspace.open(spark, output_dir)),
        data_dir,
        "new_listens",
        batches,
    )


def _consume_table(
    consumer: MicroBatchConsumer, data_dir: str, table_name: str, batches: int
) -> DataFrame:
    return consumer.drain(
        replay_table(consumer.workspace, data_dir, table_name, batches)
    )
