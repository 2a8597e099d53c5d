"""Training and batch inference jobs for the ALS factor model.

Jobs load the latest model version from ``model_dir``, which defaults to the data directory. Saving adds a new
version without modifying existing files, so ``output_dir`` may be the directory the model was loaded from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.axes import AXES, PAIR_COLUMNS, SONG, USER, Axis
from tastemill.defaults import NUM_FACTORS, NUM_ITERATIONS, TOP_N, REGULARIZATION, SEED
from tastemill.jobs.inputs import (
    fit_factor_model_on_sample,
    fit_and_save_factor_model,
    union_axes,
)
from tastemill.operators.als import TrainingSet, fold_in
from tastemill.operators.catalog import attach_names
from tastemill.operators.evaluation import (
    EXACT_MEAN_PRECISION,
    list_precision,
    with_hits,
)
from tastemill.operators.factor_model import AlsSettings, FactorModel
from tastemill.operators.interactions import (
    HAS_IDS,
    UserFilter,
    get_distinct_pairs,
    find_new_pairs,
    get_weighted_pairs,
)
from tastemill.operators.matrix import SurrogateKeys
from tastemill.operators.segments import segment_vectors
from tastemill.plans.joins import lookup_join
from tastemill.plans.parallel import map_concurrently, run_concurrently
from tastemill.plans.staging import materialize
from tastemill.sources.csv_folders import read_lines, write_lines
from tastemill.sources.deliveries import parse_listen_lines
from tastemill.sources.tables import content_digest, read_table, create_local_dataframe
from tastemill.sources.workspace import Workspace

NUM_USER_SEGMENTS = 8


def als_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: int = NUM_FACTORS,
    regularization: float = REGULARIZATION,
    iterations: int = NUM_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit the factor model on all feedback, save it with its id mappings, and return the reloaded factors."""
    settings = AlsSettings(factors, regularization, iterations, seed)
    training_set = TrainingSet.of_log(read_table(spark, data_dir, "listens"))
    model = fit_and_save_factor_model(
        training_set, settings, Workspace.open(spark, output_dir)
    )
    factors_with_counts = {
        axis: model.tables[axis].join(
            training_set.dictionaries[axis].drop(axis.id_column), axis.index_column
        )
        for axis in AXES
    }
    return union_axes(factors_with_counts, "pairs", "features")


def als_train_from_csv(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    *,
    factors: int = NUM_FACTORS,
    regularization: float = REGULARIZATION,
    iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Fit and save the factor model on a directory of CSV logs, and return the reloaded factors.

    Columns are resolved from each file's own header. Invalid records are written to ``quarantine``.
    """
    workspace = Workspace.open(spark, output_dir)
    settings = AlsSettings(factors, regularization, iterations)
    records = materialize(parse_listen_lines(read_lines(spark, log_dir)))
    training_set, _ = run_concurrently(
        spark,
        lambda: TrainingSet.of(get_weighted_pairs(records.filter("status = 'ok'"))),
        lambda: workspace.store(
            "quarantine", records.filter("status != 'ok'").drop(*PAIR_COLUMNS, "target")
        ),
    )
    model = fit_and_save_factor_model(training_set, settings, workspace)

    def with_totals(axis: Axis) -> DataFrame:
        agg_exprs = (F.expr("count(*) AS pairs"), F.expr("sum(weight) AS total_weight"))
        return model.tables[axis].join(
            training_set.pairs.groupBy(axis.id_column).agg(*agg_exprs), axis.id_column
        )

    return union_axes(
        {axis: with_totals(axis) for axis in AXES}, "pairs", "total_weight", "features"
    )


def csv_to_factor_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct the source CSV files from ``listen_lines`` under ``log``, and run ``als_train_from_csv`` on them."""
    workspace = Workspace.open(spark, output_dir)
    write_lines(read_table(spark, data_dir, "listen_lines"), workspace.path("log"))
    return als_train_from_csv(spark, workspace.path("log"), workspace.folder)


def promote_als_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    factors: int = NUM_FACTORS,
    regularization: float = REGULARIZATION,
    iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Retrain on ``listens``, compare with the saved model on new ``new_listens`` pairs, and publish the better one.

    The retrained model is published to ``output_dir`` only if its precision on unplayed songs is strictly higher;
    otherwise the saved model is copied there. The retrained model is always kept under ``retrained``.
    """
    workspace = Workspace.open(spark, output_dir)
    settings = AlsSettings(factors, regularization, iterations)
    listens = read_table(spark, data_dir, "listens").filter(HAS_IDS)
    truth = materialize(
        find_new_pairs(read_table(spark, data_dir, "new_listens"), listens)
    )
    cohort = materialize(truth.select("msno").distinct())
    model_paths = {
        "saved": model_dir or data_dir,
        "retrained": workspace.path("retrained"),
    }
    fit_and_save_factor_model(
        TrainingSet.of_log(listens), settings, workspace.child("retrained")
    )
    models = {name: FactorModel.load(spark, path) for name, path in model_paths.items()}
    candidate_songs = (
        models["saved"]
        .tables[SONG]
        .unionByName(models["retrained"].tables[SONG])
        .select("song_id")
    )
    keys = SurrogateKeys.of(
        truth.unionByName(candidate_songs, allowMissingColumns=True)
    )
    encoded_truth = keys.replace_ids(truth)

    def evaluate_model(name: str) -> tuple:
        recs = keys.replace_ids(models[name].recommend(users=cohort, exclude=listens))
        metrics = list_precision(
            encoded_truth.select("msno").distinct(), recs, encoded_truth
        )
        agg_exprs = ("count(*)", "count_if(listed > 0)", "nvl(sum(hits), 0)")
        return metrics.selectExpr(*agg_exprs, EXACT_MEAN_PRECISION).first()

    results = map_concurrently(spark, models, evaluate_model)
    best_name = max(results, key=lambda name: results[name].mean_precision or 0)
    models[best_name].save(workspace)
    schema = "model string, users bigint, served bigint, hits bigint, mean_precision double, published boolean"
    return create_local_dataframe(
        spark,
        [(name, *result, name == best_name) for name, result in results.items()],
        schema,
    )


def als_retrain_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = TOP_N,
    users: UserFilter = None,
) -> DataFrame:
    """Retrain and save the factor model, and return each user's top ``n`` songs with names. ``held`` flags played songs."""
    training_set = TrainingSet.of_log(read_table(spark, data_dir, "listens"))
    recs = fit_and_save_factor_model(
        training_set, AlsSettings(), Workspace.open(spark, output_dir)
    ).recommend(n, users)
    keys = training_set.indexed.keys
    flagged_recs = with_hits(keys.replace_ids(recs), training_set.indexed.keyed).toDF(
        "user", "song", "score", "rank", "hit"
    )
    songs = attach_names(
        keys.names[SONG].toDF("song", "song_id"),
        read_table(spark, data_dir, "song_catalog"),
    )
    enriched_recs = lookup_join(flagged_recs, songs, "song").join(
        keys.names[USER].toDF("user", "msno"), "user"
    )
    return enriched_recs.selectExpr(
        *PAIR_COLUMNS, "name", "hit = 1 AS held", "score", "rank"
    )


def als_top_n(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = TOP_N,
    users: UserFilter = None,
) -> DataFrame:
    """Fit and save the factor model on the training sample, and return each user's top ``n`` songs, played or not."""
    model = fit_factor_model_on_sample(
        read_table(spark, data_dir, "listens"), Workspace.open(spark, output_dir)
    )
    return model.recommend(n, users)


def als_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain on both logs, warm-starting from the saved song factors, and return one row per vector component.

    The new model is saved to ``output_dir``. A rerun in that directory with the same pairs and saved factors
    resumes after the last completed ALS half-iteration.
    """
    workspace = Workspace.open(spark, output_dir, resume=True)
    listens = read_table(spark, data_dir, "listens").unionByName(
        read_table(spark, data_dir, "new_listens")
    )
    training_set = TrainingSet.of(get_weighted_pairs(listens))
    saved_model = FactorModel.load(spark, model_dir or data_dir, axes=[SONG])
    checkpoints = workspace.child(
        f"progress/{content_digest(training_set.pairs)}-{content_digest(saved_model.vectors(SONG))}"
    )
    model = training_set.refit(saved_model, SONG, checkpoints)
    model.save(workspace)
    return union_axes(model.tables, "posexplode(features) AS (dim, value)")


def als_fold_in(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Fold in the ``new_listens`` users that have no vector, keeping the saved song factors fixed.

    Writes their vectors to ``folded_in_users`` in ``output_dir``, along with a new model version that includes them.
    """
    workspace = Workspace.open(spark, output_dir)
    model = FactorModel.load(spark, model_dir or data_dir)
    existing_users = model.vectors(USER).selectExpr("id AS msno")
    pairs = get_weighted_pairs(read_table(spark, data_dir, "new_listens")).join(
        existing_users, "msno", "left_anti"
    )
    new_vectors = workspace.store(
        "folded_in_users", fold_in(pairs, USER, model.vectors(SONG), model.settings)
    )
    model.with_vectors({USER: new_vectors}).save(workspace)
    return new_vectors.selectExpr(
        "id AS msno", "posexplode(vector) AS (dim, value)", "degree AS pairs"
    )


def als_saved_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = TOP_N,
    users: UserFilter = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's top ``n`` songs with names, played or not, from the model in ``model_dir`` or ``data_dir``."""
    recs = FactorModel.load(spark, model_dir or data_dir).recommend(n, users)
    return attach_names(recs, read_table(spark, data_dir, "song_catalog"))


def als_unseen_top_n(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = TOP_N,
    users: UserFilter = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's top ``n`` unplayed songs, regardless of the size of their history."""
    model = FactorModel.load(spark, model_dir or data_dir)
    return model.recommend(n, users, exclude=read_table(spark, data_dir, "listens"))


def approx_factor_top_n(
    spark: SparkSession, data_dir: str, *, n: int = TOP_N, model_dir: str | None = None
) -> DataFrame:
    """Return each user's top ``n`` songs, played or not, without scoring every song.

    Songs are pruned only when their vector norm or direction rules them out, so results are exact at any scale.
    """
    return FactorModel.load(spark, model_dir or data_dir).recommend(n)


def song_audiences(
    spark: SparkSession, data_dir: str, *, n: int = TOP_N, model_dir: str | None = None
) -> DataFrame:
    """Return, for each song, the ``n`` highest-scoring users who have not played it."""
    return FactorModel.load(spark, model_dir or data_dir).audiences(
        n, exclude=read_table(spark, data_dir, "listens")
    )


def factor_similar_songs(
    spark: SparkSession, data_dir: str, *, n: int = TOP_N, model_dir: str | None = None
) -> DataFrame:
    """Return each song's ``n`` nearest neighbors by factor cosine similarity, whether or not they share a listener."""
    return FactorModel.load(spark, model_dir or data_dir, axes=[SONG]).similar(SONG, n)


def score_new_pairs(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score each pair in ``new_listens``. ``status`` indicates whether the model lacks the user, the song or both."""
    status_expr = """CASE WHEN user_vector IS NULL AND song_vector IS NULL THEN 'cold_both'
                     WHEN user_vector IS NULL THEN 'cold_user'
                     WHEN song_vector IS NULL THEN 'cold_song'
                     ELSE 'scored' END AS status"""
    pairs = get_distinct_pairs(read_table(spark, data_dir, "new_listens"))
    return (
        FactorModel.load(spark, model_dir or data_dir)
        .score(pairs)
        .selectExpr(*PAIR_COLUMNS, "score", status_expr)
    )


def user_taste_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = NUM_USER_SEGMENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster users into taste segments by their normalized vectors, and write the centroids to ``centres``."""
    model = FactorModel.load(spark, model_dir or data_dir, axes=[USER])
    clusters = segment_vectors(model.directions(USER), model.factors, segments)
    Workspace.open(spark, output_dir).store("centres", clusters.centres)
    return clusters.members.withColumnRenamed("id", "msno")
