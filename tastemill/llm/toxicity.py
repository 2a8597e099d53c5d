"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

A lexicon assigns each word a class, the grammar in ``transducers`` weights each clause, and logistic
regression maps a document's weight and length to a probability. Labels are used to extend the insult
lexicon, in any language, and to fit the regression. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tastemill.llm.batches import map_column, cache_per_worker
from tastemill.llm.chunks import CachedChunkEncoder
from tastemill.llm.documents import doc_id, text_bytes, row_struct
from tastemill.llm.toxicity_words import WORD_CLASSES
from tastemill.llm.transducers import (
    CLOSE_QUOTE,
    COMMA,
    END,
    HARM,
    INSULT,
    OPEN_QUOTE,
    OTHER,
    PUNCTUATION,
    GrammarWeights,
    build_transition_table,
    score_clause,
)
from tastemill.plans.ranking import hash_sample
from tastemill.plans.staging import materialize
from tastemill.sources.tables import create_local_dataframe

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_LEARNED_TERMS = 100_000
# To be learned as an insult, a term needs this minimum share of toxic mentions and number of toxic documents.
PURITY, FEWEST_DOCUMENTS = 0.9, 2
# The probability of its toxic mentions occurring by chance must also be below this level.
SIGNIFICANCE_LEVEL = 1e-3
STEM_LENGTHS = (4, 5, 6)

WORD = r"[\p{L}\p{N}]+(?:'\p{L}+)?"
TOKEN = regex.compile(rf"{WORD}|[.!?;,。！？，\n\"“«„”»]")
# Coefficients used without labels: one per column of ``_build_features``, starting with the intercept.
PRIOR_COEFFICIENTS = (8.0, 4.0, -4.0, 4.0)
PRIOR_STRENGTH = 0.05
NEWTON_STEPS = 50
MODEL_SCHEMA = "word_classes map<string, int>, insult_stems array<string>, weights array<double>, curve array<double>"


@dataclass(frozen=True)
class Lexicon:
    """A mapping from whole words to classes, plus stems that match further insults by prefix."""

    word_classes: Mapping[str, int] = field(default_factory=WORD_CLASSES.copy)
    insult_stems: frozenset[str] = frozenset()

    def with_insults(self, words: frozenset[str], stems: frozenset[str]) -> Lexicon:
        """Return a copy with the given insults added. Words that already have a class keep it."""
        return Lexicon(
            dict.fromkeys(words, INSULT) | dict(self.word_classes),
            self.insult_stems | stems,
        )

    def classify(self, chunk: str) -> bytes:
        """Classify each word and punctuation mark in a chunk. A straight quote opens if no word precedes it."""
        classes = bytearray()
        for token in TOKEN.findall(chunk.lower().replace("’", "'")):
            if token == '"':
                classes.append(
                    CLOSE_QUOTE if classes.strip(bytes([END, COMMA])) else OPEN_QUOTE
                )
            elif token in self.word_classes:
                classes.append(self.word_classes[token])
            else:
                is_insult = not self.insult_stems.isdisjoint(
                    [token[:length] for length in STEM_LENGTHS]
                )
                classes.append(INSULT if is_insult else OTHER)
        return bytes(classes)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, grammar weights and logistic regression coefficients (``curve``). The defaults need no training."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    weights: GrammarWeights = GrammarWeights()
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        word_classes, stems, weights, curve = spark.read.parquet(path).first()
        return cls(
            Lexicon(word_classes, frozenset(stems)),
            GrammarWeights(*weights),
            tuple(curve),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later batches are scored consistently."""
        lexicon = sorted(self.lexicon.word_classes.items()), sorted(
            self.lexicon.insult_stems
        )
        create_local_dataframe(
            spark, [(*lexicon, astuple(self.weights), self.curve)], MODEL_SCHEMA
        ).write.parquet(path)

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Learn insults and coefficients from at most ``max_examples`` labelled documents, sampled by id hash.

        ``labels`` has ``doc_id, toxic``. Values other than 0 and 1 are ignored, and conflicting labels resolve to 1.
        """
        examples = _select_training_examples(docs, labels, max_examples)
        model = replace(
            self, lexicon=self.lexicon.with_insults(*_learn_insults(examples))
        )
        training_table = (
            model._scored(examples).select("weight", "n_words", "toxic").toArrow()
        )
        sorted_table = training_table.sort_by(
            [(name, "ascending") for name in training_table.schema.names]
        )
        weight, n_words, toxic = (column.to_numpy() for column in sorted_table.columns)
        return replace(
            model,
            curve=_fit_logistic_regression(_build_features(weight, n_words), toxic),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, weight, n_clauses, n_words`` for every row. ``n_clauses`` counts matching clauses.

        The score is in [0, 1] and depends only on the text. It is 0 when no clause matches, including for null
        or empty text.
        """
        return self._scored(docs.select(doc_id(), text_bytes()))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below ``threshold``, with all their columns."""
        scored_df = self._scored(docs.select(row_struct(), text_bytes()))
        return scored_df.filter(F.col("score") < threshold).select("row.*")

    def _scored(self, texts: DataFrame) -> DataFrame:
        get_scorer = cache_per_worker(
            texts.sparkSession,
            partial(ToxicityScorer, self.lexicon, self.weights, self.curve),
        )
        schema = "score double, weight double, n_clauses bigint, n_words bigint"
        return map_column(texts, "text", lambda values: get_scorer()(values), schema)


class ToxicityScorer:
    """Scores a batch of texts by running a model's grammar over their clauses."""

    def __init__(
        self, lexicon: Lexicon, weights: GrammarWeights, curve: tuple[float, ...]
    ):
        self.lexicon = CachedChunkEncoder(
            partial(map, lexicon.classify), "u1", answer_bytes=8
        )
        self.grammar = build_transition_table(weights)
        self.curve = np.array(curve)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        classes, offsets = self.lexicon.by_text(texts)
        clause_offsets = np.union1d(offsets, np.flatnonzero(classes == END))
        # Every pattern contains an insult or a harm verb, so other clauses have zero weight and can be skipped.
        candidates = np.unique(
            np.searchsorted(
                clause_offsets,
                np.flatnonzero(np.isin(classes, (INSULT, HARM))),
                "right",
            )
        )
        starts = clause_offsets[candidates - 1]
        ends = clause_offsets[candidates]
        symbols = classes.tobytes()
        clause_weights = np.array(
            [
                score_clause(self.grammar, symbols[start:end])
                for start, end in zip(starts, ends)
            ]
        )

        text_idx = np.searchsorted(offsets, starts, "right") - 1
        text_weights = np.bincount(text_idx, clause_weights, len(texts)).astype(
            np.float64
        )
        punctuation_idx = np.flatnonzero(np.isin(classes, PUNCTUATION))
        n_words = np.diff(offsets - np.searchsorted(punctuation_idx, offsets))
        scores = np.where(
            text_weights > 0,
            _sigmoid(_build_features(text_weights, n_words) @ self.curve),
            0,
        )
        return (
            scores,
            text_weights,
            np.bincount(text_idx[clause_weights > 0], minlength=len(texts)),
            n_words,
        )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, toxic`` for labelled documents, deduplicated so that near-duplicates do not dominate training."""

    def compute_minhash_keys(texts: pa.Array) -> list:
        word_lists = (text.split() for text in texts.to_pylist())
        doc_shingles = (
            map(
                b" ".join,
                zip(words, words[1:], words[2:]) if len(words) > 2 else [words],
            )
            for words in word_lists
        )
        return [[min(shingles, key=xxh32_intdigest) for shingles in doc_shingles]]

    valid_labels = labels.select(doc_id(), F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sample = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        max_examples,
    )
    labelled_df = (
        docs.select(doc_id(), text_bytes())
        .join(F.broadcast(sample), "doc_id")
        .drop("doc_id")
    )
    clusters = map_column(
        labelled_df, "text", compute_minhash_keys, "family binary", keep=True
    ).groupBy("family", "toxic")
    examples = materialize(clusters.agg(F.min("text").alias("text")).drop("family"))
    # The limit can only be exceeded when duplicate ids have different texts.
    return (
        examples
        if examples.count() <= max_examples
        else materialize(hash_sample(examples, "text", max_examples))
    )


def _learn_insults(examples: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Return the words and stems found almost exclusively in toxic examples. Each word counts once per example."""
    text = F.replace(F.lower(F.col("text").cast("string")), F.lit("’"), F.lit("'"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), 0))
    # Hash each toxic example to one of 64 bits, so a term's bit count is a lower bound on its distinct toxic examples.
    example_bit = F.expr(
        "shiftleft(bigint(toxic), int(pmod(xxhash64(text), 64))) AS examples"
    )
    mentions = examples.select("toxic", example_bit, "text").select(
        "toxic", "examples", F.explode(words).alias("word")
    )
    agg_funcs = {"toxic": F.sum, "mentions": F.sum, "examples": F.bit_or}
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    word_stats = materialize(
        mentions.withColumn("mentions", F.lit(1)).groupBy("word").agg(*agg_exprs)
    )
    toxic_share = word_stats.selectExpr(
        "(nvl(sum(toxic), 0) + 1) / (nvl(sum(mentions), 0) + 1)"
    ).first()[0]

    stem_exprs = [
        f"struct(left(word, {length}) AS term, length(word) >= {length} AS is_stem)"
        for length in STEM_LENGTHS
    ]
    terms_expr = f"array_append(filter(array({', '.join(stem_exprs)}), s -> s.is_stem), struct(word AS term, false AS is_stem))"
    learned_terms = (
        word_stats.selectExpr("*", f"inline({terms_expr})")
        .groupBy("term", "is_stem")
        .agg(*agg_exprs)
        .filter(f"toxic >= {max(PURITY, (1 + toxic_share) / 2)} * mentions")
        .filter(f"bit_count(examples) >= {FEWEST_DOCUMENTS}")
        .filter(F.pow(F.lit(toxic_share), "toxic") < SIGNIFICANCE_LEVEL)
        .orderBy(F.desc("toxic"), "term", "is_stem")
        .take(MAX_LEARNED_TERMS)
    )
    return tuple(
        frozenset(row.term for row in learned_terms if row.is_stem == is_stem)
        for is_stem in (False, True)
    )


def _build_features(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log weight, log length and capped weight.

    The two logs together express density. The capped weight distinguishes a single match from several.
    """
    return np.column_stack(
        [
            np.ones(len(weight)),
            np.log(weight + 0.1),
            np.log(n_words + 20),
            np.minimum(weight, 2),
        ]
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients with damped Newton steps, regularized toward the prior to handle few or no examples."""
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
