"""Offline model evaluation jobs.

Unless noted otherwise, models are fitted on the training sample (10% of the pairs), and precision is the
fraction of a user's recommendations found in the full set of pairs. Users without recommendations score 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS, SONG, USER
from tastemill.defaults import COHORT_SAMPLE_SIZE, TOP_N
from tastemill.functions.hashing import in_sample
from tastemill.functions.numbers import power_of_two_bucket
from tastemill.jobs.inputs import (
    load_exported_model,
    load_interaction_matrix,
    load_pairs,
    fit_factor_model_on_sample,
    load_training_matrix,
    load_truth_and_training,
)
from tastemill.operators.evaluation import (
    compute_diversity,
    draw_cohort,
    summarize_exposure,
    cross_join_values,
    list_precision,
    summarize_precision_recall,
    summarize_precision,
    with_ranking_metrics,
    with_hits,
    with_mean_precision,
)
from tastemill.operators.factor_model import FACTOR_MODEL, FactorModel
from tastemill.operators.interactions import (
    UserFilter,
    compute_degrees,
    get_distinct_pairs,
    find_new_pairs,
    filter_by_users,
    subtract_pairs,
    sample_training_pairs,
    get_weighted_pairs,
)
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.neighborhood import (
    MODELS,
    NeighborModel,
    recommend_encoded_with_both_models,
    recommend_with_both_models,
)
from tastemill.operators.popularity import recommend_popular
from tastemill.plans.parallel import run_concurrently, union_all
from tastemill.plans.staging import materialize
from tastemill.sources.tables import read_table
from tastemill.sources.workspace import Workspace


def sample_cohort(
    spark: SparkSession, data_dir: str, *, draws: int = COHORT_SAMPLE_SIZE
) -> DataFrame:
    """Sample users uniformly with replacement and return them in the ``eval_panel`` schema."""
    return draw_cohort(
        get_distinct_pairs(read_table(spark, data_dir, "listens")), draws
    ).selectExpr("bigint(draw)", "msno")


def sample_cohort_truth(
    spark: SparkSession, data_dir: str, *, draws: int = COHORT_SAMPLE_SIZE
) -> DataFrame:
    """Return the full history, draw count and first draw index of each user sampled with replacement."""
    pairs = load_pairs(spark, data_dir)
    cohort = draw_cohort(pairs, draws)
    draw_stats = cohort.groupBy("msno").agg(
        F.expr("int(count(*)) AS draws"), F.expr("min(draw) AS first_draw")
    )
    return pairs.join(draw_stats, "msno")


def mark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user-based recommendations, flagging those that appear in the full log as a ``hit``."""
    pairs, matrix = load_truth_and_training(spark, data_dir)
    return with_hits(NeighborModel.fit(matrix, USER).recommend(), pairs)


def evaluate_cf(
    spark: SparkSession,
    data_dir: str,
    *,
    draws: int = COHORT_SAMPLE_SIZE,
    neighbors_dir: str | None = None,
) -> DataFrame:
    """Compute per-user and mean precision of both neighborhood models on users sampled with replacement.

    With ``neighbors_dir``, evaluate the neighbors exported there instead of fitting new ones. They should
    have been fitted on the training sample, otherwise test data leaks into the models.
    """
    pairs = get_distinct_pairs(read_table(spark, data_dir, "listens"))
    if neighbors_dir:
        cohort, train_pairs = draw_cohort(pairs, draws), materialize(
            sample_training_pairs(pairs)
        )
        recs = union_all(
            load_exported_model(train_pairs, axis, neighbors_dir)
            .recommend(users=cohort)
            .withColumn("model", F.lit(name))
            for name, axis in MODELS.items()
        )
    else:
        cohort, matrix = run_concurrently(
            spark,
            lambda: draw_cohort(pairs, draws),
            lambda: load_training_matrix(spark, data_dir),
        )
        recs = recommend_with_both_models(matrix, users=cohort)
    metrics = list_precision(
        cross_join_values(cohort, "model", MODELS),
        recs,
        filter_by_users(pairs, cohort),
        ["model"],
    )
    return with_mean_precision(
        metrics.select("model", "draw", "msno", "precision"), ["model"]
    )


def evaluate_als(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    draws: int = COHORT_SAMPLE_SIZE,
) -> DataFrame:
    """Fit and save the factor model, then evaluate the reloaded model on users sampled with replacement.

    Training songs are not excluded and count as hits. Use ``compare_models_unseen`` for a fair model comparison.
    """
    listens = read_table(spark, data_dir, "listens")
    cohort, model = run_concurrently(
        spark,
        lambda: draw_cohort(get_distinct_pairs(listens), draws),
        lambda: fit_factor_model_on_sample(listens, Workspace.open(spark, output_dir)),
    )
    return with_mean_precision(
        _evaluate_factor_model(model, listens, cohort).drop("hits")
    )


def evaluate_saved_als(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved factor model's per-draw and mean precision on ``eval_panel``, including played songs."""
    listens, panel = (
        read_table(spark, data_dir, name) for name in ("listens", "eval_panel")
    )
    return with_mean_precision(
        _evaluate_factor_model(
            FactorModel.load(spark, model_dir or data_dir), listens, panel
        )
    )


def panel_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both neighborhood models' mean precision over the draws in ``eval_panel``, which may be any size."""
    pairs, matrix = load_truth_and_training(spark, data_dir)
    panel = read_table(spark, data_dir, "eval_panel")
    # Add a placeholder row with zero draws so that each model has a result even if the panel is empty.
    draws = panel.selectExpr("msno", "1L AS draws").unionByName(
        spark.sql("SELECT string(NULL) AS msno, 0L AS draws")
    )
    cohort = draws.groupBy("msno").agg(F.expr("sum(draws) AS draws"))
    return (
        _evaluate_neighborhood_models(matrix, pairs, cohort, users=panel)
        .groupBy("model")
        .agg(
            F.expr("sum(draws) AS draws"),
            F.expr("sum(if(listed = 0, draws, 0)) AS empty_lists"),
            F.expr("try_divide(sum(draws * precision), sum(draws)) AS mean_precision"),
        )
    )


def user_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recommendation count, hits and precision for both neighborhood models."""
    return _evaluate_all_users(spark, data_dir).drop("hit_ranks")


def mean_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and mean precision over all users for both neighborhood models."""
    return summarize_precision(_evaluate_all_users(spark, data_dir), "model")


def compare_cf_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired comparison over all users: wins per model, and user-based minus item-based mean precision."""
    return (
        _evaluate_all_users(spark, data_dir)
        .groupBy("msno")
        .agg(F.expr("sum(if(model = 'user_cf', precision, -precision)) AS difference"))
        .selectExpr(
            "count(*) AS users",
            "count_if(difference > 0) AS user_cf_wins",
            "count_if(difference < 0) AS item_cf_wins",
            "avg(difference) AS mean_difference",
            "try_divide(stddev_samp(difference), sqrt(count(*))) AS standard_error",
        )
    )


def compare_models_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all three models' mean precision over all users, with the same training sample and unseen songs only."""
    pairs = load_pairs(spark, data_dir)
    train_pairs = materialize(sample_training_pairs(pairs))

    def recommend_with_als() -> DataFrame:
        model = fit_factor_model_on_sample(
            read_table(spark, data_dir, "listens"), Workspace.scratch(spark)
        )
        return model.recommend(exclude=train_pairs).withColumn(
            "model", F.lit(FACTOR_MODEL)
        )

    recs = run_concurrently(
        spark,
        lambda: materialize(
            recommend_with_both_models(InteractionMatrix.of(train_pairs))
        ),
        recommend_with_als,
    )
    model_names = [*MODELS, FACTOR_MODEL]
    cohort = cross_join_values(pairs.select("msno").distinct(), "model", model_names)
    metrics = list_precision(cohort, union_all(recs), pairs, ["model"])
    return metrics.selectExpr(
        *(
            f"avg(precision) FILTER (WHERE model = '{name}') AS {name}"
            for name in model_names
        )
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based model's per-user recall, average precision, NDCG and reciprocal rank on held-out songs."""
    pairs, matrix = load_truth_and_training(spark, data_dir)
    recs = NeighborModel.fit(matrix, SONG).recommend()
    metrics = list_precision(
        compute_degrees(pairs.filter(f"NOT {in_sample()}"), USER), recs, pairs
    )
    return with_ranking_metrics(metrics, TOP_N).selectExpr(
        "msno",
        "pairs AS held_out",
        "hits",
        "recall",
        "average_precision",
        "ndcg",
        "reciprocal_rank",
    )


def precision_by_list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both neighborhood models' mean precision and hit rate over all users at each top-N cutoff."""
    return (
        _evaluate_all_users(spark, data_dir)
        .selectExpr("*", f"explode(sequence(1, {TOP_N})) AS n")
        .withColumn(
            "precision",
            F.expr(
                "size(filter(hit_ranks, rank -> rank <= n)) / greatest(least(listed, n), 1)"
            ),
        )
        .groupBy("model", "n")
        .agg(
            F.expr("avg(precision) AS mean_precision"),
            F.expr("avg(int(precision > 0)) AS hit_rate"),
        )
    )


def precision_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both neighborhood models' precision by training history size, in power-of-two buckets."""
    pairs, matrix = load_truth_and_training(spark, data_dir)
    history_sizes = matrix.ids[USER].selectExpr("id AS msno", "degree")
    users = pairs.select("msno").distinct().join(history_sizes, "msno", "left")
    cohort = users.selectExpr("msno", f"{power_of_two_bucket('degree')} AS bucket")
    return summarize_precision(
        _evaluate_neighborhood_models(matrix, pairs, cohort), "model", "bucket"
    ).drop("listed", "hits")


def evaluate_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the item-based model, fitted on the full log, with the popularity baseline on new ``new_listens`` pairs."""
    listens, new_listens = (
        read_table(spark, data_dir, name) for name in ("listens", "new_listens")
    )
    truth, matrix = run_concurrently(
        spark,
        lambda: materialize(find_new_pairs(new_listens, listens)),
        lambda: load_interaction_matrix(spark, data_dir),
    )
    # Evaluate on encoded ids. Cold-start users get negative codes, and songs without a code cannot be recommended.
    user_codes = compute_degrees(truth, USER).join(
        matrix.ids[USER].selectExpr("id AS msno", "code"), "msno", "left"
    )
    users = materialize(
        user_codes.withColumn(
            "user", F.expr("coalesce(code, -1 - monotonically_increasing_id())")
        )
    )
    cohort = users.selectExpr("user AS msno", "pairs")
    pair_aliases = ("user AS msno", "song AS song_id")
    encoded_truth = matrix.encode(
        truth.join(users, "msno"), SONG, "song_id", "song"
    ).selectExpr(*pair_aliases)
    item_based_recs, popularity_recs = run_concurrently(
        spark,
        lambda: NeighborModel.fit(matrix, SONG).coded_lists(users=users),
        lambda: recommend_popular(
            matrix.cells.selectExpr("user_code AS msno", "song_code AS song_id"), cohort
        ),
    )
    recs = item_based_recs.selectExpr(
        *pair_aliases, "rank", "'item_cf' AS model"
    ).unionByName(
        popularity_recs.selectExpr(*PAIR_COLUMNS, "rank", "'popular' AS model")
    )
    metrics = list_precision(
        cross_join_values(cohort, "model", ["item_cf", "popular"]),
        recs,
        encoded_truth,
        ["model"],
    )
    return summarize_precision_recall(metrics, "model")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood model's coverage of played songs and popularity bias when fitted on the full log."""
    matrix = load_interaction_matrix(spark, data_dir)
    songs = matrix.ids[SONG].selectExpr("code AS song_id", "degree AS pairs")
    recs = recommend_encoded_with_both_models(matrix).withColumnRenamed(
        "song", "song_id"
    )
    return summarize_exposure(recs, songs, songs.count())


def list_diversity(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute intra-list diversity per user and model: one minus the mean cosine similarity of the saved song vectors.

    Both neighborhood models are fitted on the full log. ``songs`` counts the recommended songs that have a
    non-zero vector; a list needs at least two.
    """
    model = FactorModel.load(spark, model_dir or data_dir, axes=[SONG])
    matrix = load_interaction_matrix(spark, data_dir)
    recs = recommend_encoded_with_both_models(matrix).withColumnRenamed(
        "song", "song_id"
    )
    unit_vectors = matrix.encode(
        model.directions(SONG).withColumnRenamed("id", "song_id"), SONG, "song_id", "id"
    )
    diversity = compute_diversity(recs, ["model", "user"], unit_vectors, model.factors)
    return matrix.decode(diversity, USER, "user", "msno").select(
        "model", "msno", "songs", "diversity"
    )


def als_saved_loss(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved factor model's training loss on the current log, over the full user-song matrix."""
    return FactorModel.load(spark, model_dir or data_dir).loss(
        get_weighted_pairs(read_table(spark, data_dir, "listens"))
    )


def als_percentile_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.0,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the percentile rank of each newly played song under the saved factor model (0 is best, 0.5 is random).

    Every pair is compared with every song. A positive ``tolerance`` enables cheaper estimates within that error.
    """
    listens, new_listens = (
        read_table(spark, data_dir, name) for name in ("listens", "new_listens")
    )
    return FactorModel.load(spark, model_dir or data_dir).percentiles(
        subtract_pairs(new_listens, listens), tolerance
    )


def _evaluate_neighborhood_models(
    matrix: InteractionMatrix,
    pairs: DataFrame,
    cohort: DataFrame,
    users: UserFilter = None,
) -> DataFrame:
    """Compute both models' precision for each cohort row. Pass ``users`` to skip scoring all other users."""
    recs = recommend_with_both_models(matrix, users=users)
    return list_precision(
        cross_join_values(cohort, "model", MODELS),
        recs,
        filter_by_users(pairs, users),
        ["model"],
    )


def _evaluate_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, matrix = load_truth_and_training(spark, data_dir)
    return _evaluate_neighborhood_models(matrix, pairs, pairs.select("msno").distinct())


def _evaluate_factor_model(
    model: FactorModel, listens: DataFrame, cohort: DataFrame
) -> DataFrame:
    truth = filter_by_users(listens.select(*PAIR_COLUMNS).distinct(), cohort)
    return list_precision(cohort, model.recommend(users=cohort), truth).drop(
        "hit_ranks"
    )
