"""Test grammar-based clause weighting and learning new insults from labels. The abusive sentences are synthetic."""

import pyarrow as pa
import pytest

from tastemill.llm import queries
from tastemill.llm.documents import in_fold
from tastemill.llm.toxicity import (
    PRIOR_COEFFICIENTS,
    THRESHOLD,
    Lexicon,
    ToxicityScorer,
    ToxicityModel,
)
from tastemill.llm.transducers import GrammarWeights
from tastemill.sources.tables import read_table, create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
)

SCORER = ToxicityScorer(Lexicon(), GrammarWeights(), PRIOR_COEFFICIENTS)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("The weather is fine.", 0),
        ("What an idiot.", 1),
        ("You are an IDIOT!", 3),
        ("Thank you. Idiot!", 1),
        ("You are not an idiot.", 0.6),
        ("No. You’re an idiot.", 3),
        ("Kim said you are an idiot.", 0.75),
        ('The sign "you idiot" was stupid', 0.75 + 3),
        ("Kim said so\nYou idiot", 3),
        ("I will kill you.", 3),
        ("I will kill the process.", 0),
        ("I will never hurt you.", 0.6),
        ("I am not going to hurt you.", 0.6),
        ("Kim wrote that I will never hurt you.", 0.15),
        ("Smoking may hurt you.", 0.75),
        ("No, you idiot!", 3),
        ("I don't care, I will kill you.", 3),
        ("No, I'll hurt you.", 3),
        ("I will never, ever hurt you.", 0.6),
        ("You are, frankly, an idiot.", 3),
        ("I said you are an idiot.", 3),
        ("I was called an idiot.", 0.25),
        ("Kim claimed I said you are an idiot.", 0.75),
    ],
)
def test_term_weight_depends_on_clause_context(text, weight):
    assert SCORER(pa.array(["you", text, "idiot"]))[1].tolist() == pytest.approx(
        [0, weight, 1]
    )


def test_word_count_excludes_punctuation():
    assert SCORER(pa.array(['Well, "one", two; three!', ", ,"]))[3].tolist() == [4, 0]


def test_untrained_scorer_flags_direct_abuse_but_not_mentions():
    abusive = ["You are a pathetic loser.", "I will find and kill you."]
    harmless = [
        "You are not a loser.",
        "Kim said they would kill him.",
        f"Take the trash out. {generate_text(1, 100)}",
    ]
    assert (SCORER(pa.array(abusive + harmless))[0] >= THRESHOLD).tolist() == [
        True
    ] * 2 + [False] * 3


def test_fit_learns_unknown_insults_and_their_inflections(spark):
    def build_text(seed, words):
        return " ".join(
            f"{generate_text(10 * seed + i, 15)} {word}" for i, word in enumerate(words)
        )

    docs = [
        (n, build_text(n, [f"grolb{n}", "zzt", f"grolb{n}s"] if n % 5 == 0 else "abc"))
        for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (900, 0),
    ]
    model = ToxicityModel().fit(
        create_documents_df(spark, docs + EDGE_CASE_DOCS),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )
    test_docs = [
        (1, build_text(200, ["Grolbest", "grolbish", "zzt"])),
        (2, build_text(201, "abc")),
        *EDGE_CASE_DOCS,
    ]
    assert collect_sorted_rows(
        model.drop_toxic(create_documents_df(spark, test_docs))
    ) == collect_sorted_rows(create_documents_df(spark, test_docs[1:]))


def test_model_save_and_load_round_trips(spark, tmp_path):
    lexicon = Lexicon().with_insults(frozenset({"zzt"}), frozenset({"grolb"}))
    model = ToxicityModel(lexicon, GrammarWeights(negated=0.1), (1.5, 2.0, -0.3, 4.0))
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "sum(predicted * toxic) / sum(predicted)",
        "sum(predicted * toxic) / sum(toxic)",
    )
    precision, recall = scored_df.filter("held_out").selectExpr(*metric_exprs).first()
    assert precision >= 0.95 and recall >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    assert (
        queries.toxicity_model(
            docs_df, labels_df.filter(in_fold(*queries.TOXICITY_TEST_FOLD))
        )
        == ToxicityModel()
    )


def test_edge_case_docs_score_zero_after_training_on_empty_tables(spark):
    model = ToxicityModel().fit(
        create_documents_df(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(model.score(create_documents_df(spark, []))) == []
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, EDGE_CASE_DOCS)), "doc_id", "score"
    ) == sort_rows((n, 0.0) for n, _ in EDGE_CASE_DOCS)
