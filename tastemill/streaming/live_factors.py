"""Streaming jobs for the saved factor model: request serving, online precision and incremental updates.

The jobs load the latest model from ``model_dir``, defaulting to the model in the data directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.axes import AXES, PAIR_COLUMNS, Axis
from tastemill.jobs.inputs import union_axes
from tastemill.operators.catalog import attach_names
from tastemill.operators.dictionaries import IndexedPairs, encode, extend_dictionary
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.interactions import get_weighted_pairs, get_weighted_plays
from tastemill.operators.least_squares import AlsHalfStep, compute_gram_matrix
from tastemill.operators.requests import (
    FactorModelServer,
    deduplicate_requests,
    unanswered,
)
from tastemill.plans.joins import lookup_join
from tastemill.plans.parallel import map_concurrently, run_concurrently
from tastemill.plans.staging import materialize, scratch_scope
from tastemill.sources.changing_tables import AppendLog
from tastemill.sources.tables import REQUEST_SCHEMA, read_table, create_local_dataframe
from tastemill.sources.workspace import Workspace
from tastemill.streaming.consumer import (
    MicroBatchConsumer,
    sort_by_bucket,
    deduplicate_new_rows,
    build_bucket_filter,
    build_range_filter,
)
from tastemill.streaming.replay import REPLAY_BATCHES, replay_table

VALIDATED_REQUEST_SCHEMA = f"{REQUEST_SCHEMA}, reason string"


class RequestServingConsumer(MicroBatchConsumer):
    """Serves each request once, appending recommendations with song names to ``answers``.

    Requests that get no recommendations are written to ``unanswered`` with a reason.
    """

    def __init__(
        self, workspace: Workspace, model: FactorModel, catalog: DataFrame
    ) -> None:
        super().__init__(workspace)
        self.server = FactorModelServer(model)
        self.catalog = catalog
        self.requests = self.ledger("requests", VALIDATED_REQUEST_SCHEMA)
        self.unanswered = self.ledger("unanswered", VALIDATED_REQUEST_SCHEMA)
        self.answers = self.ledger(
            "answers",
            "request_id bigint, msno string, song_id string, name string, score double, rank int",
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        requests = _record_new_requests(
            batch_df, self.server, self.requests, batch_name
        )
        valid_requests = requests.filter("reason IS NULL")
        recs = self.answers.add(
            batch_name,
            lambda: attach_names(self.server.answer(valid_requests), self.catalog),
        )
        self.unanswered.add(batch_name, unanswered(requests, recs))

    def result(self) -> DataFrame:
        return self.answers.read()


class RequestPrecisionConsumer(MicroBatchConsumer):
    """Counts, for each request, the recommended songs that the user played within the next 24 hours.

    The stream is a union of requests and plays, each with nulls in the other's columns. The 24-hour window
    covers the end of one calendar day and the start of the next, so a user-song pair's first and last play
    per day determine every hit. This avoids joining a heavy user's requests to all of their plays.
    """

    def __init__(self, workspace: Workspace, model: FactorModel) -> None:
        super().__init__(workspace)
        self.server = FactorModelServer(model)
        self.requests = self.ledger("requests", VALIDATED_REQUEST_SCHEMA)
        self.lists = self.ledger(
            "lists",
            "request_id bigint, msno string, requested_at timestamp_ntz, day date, song_id string",
        )
        self.plays = self.ledger(
            "plays",
            "msno string, song_id string, day date, first timestamp_ntz, last timestamp_ntz",
        )
        self.results = self.ledger(
            "results",
            "request_id bigint, msno string, listed int, hits int, precision double, batch string",
            revised_by="request_id",
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        def serve_new_requests() -> DataFrame:
            requests = batch_df.filter("requested_at IS NOT NULL").select(
                *StructType.fromDDL(REQUEST_SCHEMA).names
            )
            valid_requests = _record_new_requests(
                requests, self.server, self.requests, batch_name
            ).filter("reason IS NULL")
            return self.lists.add(
                batch_name, partial(self._dated_lists, valid_requests)
            )

        daily_plays = (
            batch_df.filter("played_at IS NOT NULL")
            .groupBy(*PAIR_COLUMNS, F.expr("date(played_at) AS day"))
            .agg(F.expr("min(played_at) AS first"), F.expr("max(played_at) AS last"))
        )
        recs, plays = run_concurrently(
            self.workspace.spark,
            serve_new_requests,
            lambda: self.plays.add(batch_name, daily_plays),
        )
        affected_user_days = plays.selectExpr(
            "msno", "explode(array(day, day - 1)) AS day"
        ).union(recs.select("msno", "day"))
        self.results.add(
            batch_name,
            lambda: self._count_hits(affected_user_days).withColumn(
                "batch", F.lit(batch_name)
            ),
        )

    def result(self) -> DataFrame:
        return self.results.read().drop("batch")

    def _dated_lists(self, requests: DataFrame) -> DataFrame:
        """Return a dated row per request and recommended song, with a null song if there are no recommendations."""
        dated_requests = requests.selectExpr(
            "request_id", "msno", "requested_at", "date(requested_at) AS day"
        )
        return dated_requests.join(
            self.server.answer(requests).select("request_id", "song_id"),
            "request_id",
            "left",
        )

    def _count_hits(self, affected_user_days: DataFrame) -> DataFrame:
        """Recompute hits for the requests of the given users and days, skipping files outside the date range."""
        recs_in_range = self.lists.read().filter(
            build_range_filter(affected_user_days, "day")
        )
        recs = materialize(
            lookup_join(
                recs_in_range,
                affected_user_days.distinct(),
                ["msno", "day"],
                "left_semi",
            )
        )
        windows = recs.selectExpr(
            "* EXCEPT (day)", "posexplode(array(day, day + 1)) AS (later, day)"
        )
        plays = self.plays.read().filter(build_range_filter(windows, "day"))
        daily_plays = plays.groupBy(*PAIR_COLUMNS, "day").agg(
            F.expr("min(first) AS first"), F.expr("max(last) AS last")
        )
        is_hit = "if(later = 0, last > requested_at, first <= requested_at + INTERVAL 24 HOURS)"
        return (
            lookup_join(windows, daily_plays, [*PAIR_COLUMNS, "day"], "left")
            .groupBy("request_id", *PAIR_COLUMNS)
            .agg(F.expr(f"bool_or({is_hit}) AS hit"))
            .groupBy("request_id", "msno")
            .agg(
                F.expr("int(count(song_id)) AS listed"),
                F.expr("int(count_if(hit)) AS hits"),
            )
            .selectExpr("*", "hits / greatest(listed, 1) AS precision")
        )


class FactorUpdateConsumer(MicroBatchConsumer):
    """Recomputes each batch's user vectors, then its song vectors, from all their historical and streamed pairs.

    Historical pairs are bucketed by user and by song, so a batch reads only the buckets of its ids. Each axis's
    Gram matrix is maintained as a sum of deltas, so only the vectors referenced by those pairs are shuffled.
    Pairs and vectors are keyed by the stream's own stable indices instead of their long string ids.
    """

    SAVED = "-saved"

    def __init__(
        self, workspace: Workspace, model: FactorModel, history: DataFrame
    ) -> None:
        super().__init__(workspace)
        self.saved = model
        self.indices = {
            axis: self.ledger(
                f"{axis.name}_indices",
                f"{axis.id_column} string, {axis.index_column} bigint",
            )
            for axis in AXES
        }
        self.pairs = self.ledger(
            "pairs", "user_index bigint, song_index bigint, weight int"
        )
        self.grams = {
            axis: self.ledger(f"{axis.name}_gram_changes", "cell int, change double")
            for axis in AXES
        }
        self.vectors = {
            axis: self.ledger(
                f"{axis.name}_updates",
                "id bigint, vector array<double>, batch string",
                revised_by="id",
            )
            for axis in AXES
        }
        if not all(workspace.has(_history_table_name(axis)) for axis in AXES):
            with scratch_scope(workspace.spark):
                map_concurrently(
                    workspace.spark,
                    AXES,
                    partial(self._start, IndexedPairs.of(get_weighted_plays(history))),
                )
        self.history = {
            axis: workspace.read(
                _history_table_name(axis), f"{self.pairs.schema}, bucket int"
            )
            for axis in AXES
        }

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_pairs = self.pairs.add(
            batch_name, partial(self._indexed, batch_df, batch_name)
        )
        for axis in AXES:
            self._record(axis, batch_name, partial(self._solve, batch_pairs, axis))

    def result(self) -> DataFrame:
        """Return the current vectors as ``axis, id, features``, with ``updated`` set for those the stream recomputed."""
        columns = (
            "CAST(vector AS array<float>) AS features",
            f"batch != '{self.SAVED}' AS updated",
        )
        return union_axes({axis: self._current(axis) for axis in AXES}, *columns)

    def model(self) -> FactorModel:
        """Return the saved model with all updates applied. Existing ids keep their index."""
        return self.saved.with_vectors({axis: self._current(axis) for axis in AXES})

    def _current(self, axis: Axis) -> DataFrame:
        """Return the latest ``id, vector, batch`` rows for one axis."""
        vectors = self.vectors[axis].read().withColumnRenamed("id", "index")
        return (
            self.indices[axis]
            .read()
            .toDF("id", "index")
            .join(vectors, "index")
            .drop("index")
        )

    def _start(self, history: IndexedPairs, axis: Axis) -> None:
        """Initialize one axis with the known ids and saved vectors, then write the bucketed historical pairs.

        The initial log entries are named ``SAVED``, which sorts before all batch names.
        """
        saved_vectors = self.saved.vectors(axis).withColumnRenamed("id", axis.id_column)
        dictionary = extend_dictionary(
            history.dictionaries[axis], saved_vectors, axis
        ).drop("added")
        indexed_vectors = encode(
            saved_vectors, {axis: self.indices[axis].add(self.SAVED, dictionary)}
        )
        self._record(
            axis,
            self.SAVED,
            lambda: indexed_vectors.withColumnRenamed(axis.index_column, "id"),
        )
        pairs = history.cells.selectExpr("user_index", "song_index", "int(weight)")
        self.workspace.store_once(
            _history_table_name(axis),
            sort_by_bucket(pairs, axis.index_column, axis.opposite.index_column),
        )

    def _indexed(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Assign an index to each new id and return the batch's weighted pairs encoded as indices."""
        spark = self.workspace.spark
        pairs = Workspace.scratch(spark).store("arrived", get_weighted_pairs(batch_df))

        def update_dictionary(axis: Axis) -> DataFrame:
            index_log = self.indices[axis]
            index_log.add(
                batch_name,
                lambda: extend_dictionary(index_log.read(), pairs, axis)
                .filter("added")
                .drop("added"),
            )
            return index_log.read()

        return encode(pairs, map_concurrently(spark, AXES, update_dictionary)).drop(
            *PAIR_COLUMNS
        )

    def _record(
        self, axis: Axis, batch_name: str, compute_vectors: Callable[[], DataFrame]
    ) -> None:
        """Upsert the new vectors and append the resulting Gram matrix delta."""
        new_vectors = self.vectors[axis].add(
            batch_name,
            lambda: compute_vectors().select(
                "id", "vector", F.lit(batch_name).alias("batch")
            ),
        )

        def compute_gram_delta() -> DataFrame:
            old_vectors = (
                self.vectors[axis]
                .read(before=batch_name)
                .join(new_vectors, "id", "left_semi")
            )
            delta = compute_gram_matrix(
                new_vectors, self.saved.factors
            ) - compute_gram_matrix(old_vectors, self.saved.factors)
            return create_local_dataframe(
                self.workspace.spark,
                list(enumerate(delta.ravel())),
                self.grams[axis].schema,
            )

        self.grams[axis].add(batch_name, compute_gram_delta)

    def _solve(self, batch_pairs: DataFrame, axis: Axis) -> DataFrame:
        num_factors = self.saved.factors
        opposite = axis.opposite
        node_expr = f"{axis.index_column} AS node"
        feature_expr = f"{opposite.index_column} AS feature"
        historical_pairs = (
            self.history[axis]
            .filter(build_bucket_filter(batch_pairs, axis.index_column))
            .drop("bucket")
        )
        pairs = historical_pairs.unionByName(self.pairs.read()).selectExpr(
            node_expr, feature_expr, "weight"
        )
        half_step = AlsHalfStep.of_nodes(pairs, batch_pairs.selectExpr(node_expr))
        gram_cells = sorted(
            self.grams[opposite].read().groupBy("cell").sum("change").collect()
        )
        gram = np.reshape(
            [total for _, total in gram_cells], (num_factors, num_factors)
        )
        return half_step.solve(
            self.vectors[opposite].read(),
            num_factors,
            self.saved.settings.regularization,
            gram,
        )


def stream_serve_als_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``rec_requests`` and serve each ALS request once, with the requested number of recommendations."""
    workspace = Workspace.open(spark, output_dir)
    model = FactorModel.load(spark, model_dir or data_dir)
    consumer = RequestServingConsumer(
        workspace, model, read_table(spark, data_dir, "song_catalog")
    )
    return consumer.drain(replay_table(workspace, data_dir, "rec_requests", batches))


def stream_request_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``rec_requests`` and ``new_listens``, and track each ALS request's precision over 24 hours."""
    workspace = Workspace.open(spark, output_dir)
    requests, plays, consumer = run_concurrently(
        spark,
        lambda: replay_table(workspace, data_dir, "rec_requests", batches),
        lambda: replay_table(workspace, data_dir, "new_listens", batches),
        lambda: RequestPrecisionConsumer(
            workspace, FactorModel.load(spark, model_dir or data_dir)
        ),
    )
    return consumer.drain(requests.unionByName(plays, allowMissingColumns=True))


def stream_als_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally update the saved factor model from ``new_listens``, and save the result under ``model``."""
    workspace = Workspace.open(spark, output_dir)
    model = FactorModel.load(spark, model_dir or data_dir)
    stream, consumer = run_concurrently(
        spark,
        lambda: replay_table(workspace, data_dir, "new_listens", batches),
        lambda: FactorUpdateConsumer(
            workspace, model, read_table(spark, data_dir, "listens")
        ),
    )
    vectors = consumer.drain(stream)
    consumer.model().save(workspace.child("model"))
    return vectors


def _history_table_name(axis: Axis) -> str:
    return f"indexed_history_by_{axis.name}"


def _record_new_requests(
    df: DataFrame, server: FactorModelServer, request_log: AppendLog, batch_name: str
) -> DataFrame:
    """Deduplicate requests within and across batches, then validate, store and return the new ones."""
    existing_df = request_log.read(before=batch_name)
    return request_log.add(
        batch_name,
        lambda: server.check(
            deduplicate_new_rows(deduplicate_requests(df), existing_df, ["request_id"])
        ),
    )
