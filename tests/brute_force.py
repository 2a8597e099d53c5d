"""Brute-force reference implementations of the models in plain Python and NumPy, for small inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

Pair = tuple[str, str, int]
Vectors = dict[str, np.ndarray]


def make_skewed_pairs(seed: int, *, weighted: bool = False) -> list[Pair]:
    """Generate a small skewed dataset: popular songs, three heavy users, many identical users and an isolated user."""
    rng = random.Random(seed)
    pairs = {("loner", "rarity")}
    for user in range(150):
        pairs |= {
            (f"u{user}", f"s{int(120 * rng.random() ** 3)}")
            for _ in range(rng.choice([1, 2, 3, 6, 14]))
        }
    pairs |= {(f"u{user}", "hit") for user in range(150) if rng.random() < 0.6}
    pairs |= {
        (f"venue{user}", f"s{song}")
        for user in range(3)
        for song in range(170)
        if rng.random() < 0.7
    }
    pairs |= {
        (f"twin{user}", song) for user in range(40) for song in ("hit", "s0", "s1")
    }
    return [(*pair, rng.choice([1, 2]) if weighted else 1) for pair in sorted(pairs)]


def transpose_pairs(pairs: list[Pair]) -> list[Pair]:
    return [(song, user, weight) for user, song, weight in pairs]


def compute_cosines(pairs: list[Pair]) -> dict[str, dict[str, int]]:
    """Return the positive cosine similarities between first-column ids, as integers scaled by 1e9."""
    vectors = defaultdict(dict)
    for node, feature, weight in pairs:
        vectors[node][feature] = weight
    sq_norms = {
        node: sum(weight**2 for weight in vector.values())
        for node, vector in vectors.items()
    }
    result = defaultdict(dict)
    for node, vector in vectors.items():
        for other, other_vector in vectors.items():
            if dot := sum(
                weight * other_vector.get(feature, 0)
                for feature, weight in vector.items()
            ):
                result[node][other] = math.floor(
                    dot * 1e9 / math.sqrt(sq_norms[node] * sq_norms[other]) + 0.5
                )
    return result


def rank_top_n(
    scores: dict[str, dict[str, float]], n: int
) -> list[tuple[str, str, float, int]]:
    """Return the ``n`` highest-scoring items per key as sorted ``(key, item, score, rank)`` rows."""
    return sorted(
        (key, item, items[item], rank)
        for key, items in scores.items()
        for rank, item in enumerate(
            sorted(items, key=lambda item: (-items[item], item))[:n], 1
        )
    )


def units_to_scores(
    rows: list[tuple[str, str, int, int]],
) -> list[tuple[str, str, float, int]]:
    return [
        (key, item, scaled_score / 1e9, rank) for key, item, scaled_score, rank in rows
    ]


def compute_neighborhood_lists(
    pairs: list[Pair], model: str, k: int, n: int
) -> list[tuple[str, str, float, int]]:
    histories = defaultdict(set)
    scores = defaultdict(Counter)
    for user, song, _ in pairs:
        histories[user].add(song)
    for node, neighbor, similarity, _ in rank_top_n(
        compute_cosines(pairs if model == "user_cf" else transpose_pairs(pairs)), k
    ):
        if model == "user_cf":
            candidates = [(node, song) for song in histories[neighbor]]
        else:
            candidates = [
                (user, neighbor) for user, songs in histories.items() if node in songs
            ]
        for user, song in candidates:
            if song not in histories[user]:
                scores[user][song] += similarity
    return units_to_scores(rank_top_n(scores, n))


def solve_least_squares(
    pairs: list[Pair], fixed_factors: Vectors, regularization: float = 0.01
) -> Vectors:
    """Solve one implicit-feedback ALS step for the first-column ids, holding the second column's factors fixed."""
    gram = sum(np.outer(y, y) for y in fixed_factors.values())
    histories = defaultdict(list)
    for node, feature, weight in pairs:
        if feature in fixed_factors:
            histories[node].append((weight, fixed_factors[feature]))
    return {
        node: np.linalg.solve(
            gram
            + sum(w * np.outer(y, y) for w, y in terms)
            + regularization * len(terms) * np.eye(len(gram)),
            sum((1 + w) * y for w, y in terms),
        )
        for node, terms in histories.items()
    }


def run_als_iterations(
    pairs: list[Pair], song_factors: Vectors, regularization: float = 0.01
) -> tuple[Vectors, Vectors]:
    """Run five ALS iterations from the given song factors and return the user and song factors."""
    for _ in range(5):
        user_factors = solve_least_squares(pairs, song_factors, regularization)
        song_factors = solve_least_squares(
            transpose_pairs(pairs), user_factors, regularization
        )
    return user_factors, song_factors


def fit_factors(
    pairs: list[Pair], seed: int, factors: int = 10, regularization: float = 0.01
) -> tuple[Vectors, Vectors]:
    """Fit ALS from random user factors, solving for users last, and return the user and song factors."""
    rng = np.random.default_rng(seed)
    initial = {
        user: rng.normal(size=factors) / math.sqrt(factors)
        for user in sorted({pair[0] for pair in pairs})
    }
    return run_als_iterations(transpose_pairs(pairs), initial, regularization)[::-1]


def factor_loss(
    pairs: list[Pair], user_factors: Vectors, song_factors: Vectors
) -> float:
    loss = (
        (
            np.array(list(user_factors.values()))
            @ np.array(list(song_factors.values())).T
        )
        ** 2
    ).sum()
    for user, song, weight in pairs:
        x, y = user_factors[user], song_factors[song]
        loss += (1 + weight) * (1 - x @ y) ** 2 - (x @ y) ** 2 + 0.01 * (x @ x + y @ y)
    return loss
