"""Detect benchmark contamination in documents, using only DataFrame functions.

Each document window with the same length as a benchmark item is fingerprinted with SimHash. Multi-index
hashing (Norouzi, Punjani and Fleet, 2012) finds all items of that length within a Hamming radius, and the
candidates are verified using the exact weighted Jaccard similarity of their shingles.

A window starts at every word. Windows whose benchmark shingle weight is too low to reach the threshold for
any item are pruned before fingerprinting; this skips nearly all clean text without losing matches.
A benchmark that is too large to broadcast is represented by a fixed-size Bloom filter during the scan,
so the full set of corpus shingles is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.documents import doc_key, row_struct
from tastemill.plans.joins import lookup_join, salted_lookup_join, sized_lookup
from tastemill.plans.staging import materialize

FINGERPRINT_BITS = 64
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# IDF scale: a shingle's weight increases by this much each time the number of items containing it halves.
WEIGHT_STEP = 16
ROUNDING_TOLERANCE = 1e-9
# Estimated size of one row in a broadcast hash table.
ROW_BYTES = 128


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching document windows against benchmark items.

    At a similarity of 0.8, fingerprints differ in 10 bits on average and in at most 15 bits in 97% of cases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    blocks: int = 4

    def __post_init__(self) -> None:
        if (
            self.blocks < 2
            or FINGERPRINT_BITS % self.blocks
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"blocks must be a divisor of {FINGERPRINT_BITS} above 1, and threshold in (0, 1]"
            )

    def block(self, fingerprint: str, index: int | str) -> str:
        """Return a SQL expression that extracts one block of a fingerprint."""
        width = FINGERPRINT_BITS // self.blocks
        return (
            f"(shiftrightunsigned({fingerprint}, {index} * {width}) & {2**width - 1}L)"
        )

    def block_keys(self, fingerprint: str) -> str:
        """Return a SQL array of a fingerprint's blocks, each tagged with its index in the upper 32 bits."""
        keys = (
            f"{index << 32}L | {self.block(fingerprint, index)}"
            for index in range(self.blocks)
        )
        return f"array({', '.join(keys)})"

    @property
    def block_radius(self) -> int:
        """Per-block Hamming radius. Fingerprints within ``radius`` are this close in at least one block."""
        return self.radius // self.blocks


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, distance, start`` for each item (``item_id, text``) found in a document.

    Each row describes the most similar window, with ties going to the earliest; ``start`` is a zero-based word
    offset. Words are lowercased runs of letters and digits. Documents and items that are null or shorter than
    one shingle never match, and a document shorter than an item is treated as a single window. Duplicate rows
    are counted once.
    """
    return _find_best_matches(docs, benchmark, config).select(
        "doc.doc_id", "item_id", "similarity", "distance", "start"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, similarity`` for every row. Clean documents have similarity 0."""
    matches_by_doc = _find_best_matches(docs, benchmark, config).groupBy("doc")
    match_stats = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = lookup_join(docs.select(doc_key()), match_stats, "doc", "left").fillna(
        0, ["n_items", "similarity"]
    )
    return flagged.selectExpr(
        "doc.doc_id", "n_items > 0 AS contaminated", "n_items", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated = materialize(
        _find_best_matches(docs, benchmark, config).select("doc").distinct()
    )
    return (
        docs.select(doc_key(), row_struct())
        .join(contaminated, "doc", "left_anti")
        .select("row.*")
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join windows to item fingerprints (``item_print``) with the same ``size`` that are within the Hamming radius.

    Items are indexed under every value within ``block_radius`` of each block, so a window only looks up its
    own blocks. To avoid duplicates, a pair is emitted only for its first matching block.
    """
    bits = range(FINGERPRINT_BITS // config.blocks)
    flip_masks = [
        sum(1 << bit for bit in subset)
        for n in range(config.block_radius + 1)
        for subset in combinations(bits, n)
    ]
    index = (
        items.selectExpr("size", "fingerprint AS item_print")
        .distinct()
        .selectExpr("*", f"explode({config.block_keys('item_print')}) AS own_key")
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{mask}L' for mask in flip_masks)})) AS flip",
        )
        .selectExpr("size", "item_print", "own_key ^ flip AS block_key")
    )
    diff_bits = "fingerprint ^ item_print"
    block_conditions = [
        f"bit_count({config.block(diff_bits, n)}) <= {config.block_radius}"
        for n in range(config.blocks)
    ]
    first_matching_block = f"CASE {' '.join(f'WHEN {condition} THEN {n}' for n, condition in enumerate(block_conditions))} END"
    # Force a sort-merge join: Spark estimates the index size from the items before the explode and would broadcast it.
    return (
        windows.selectExpr(
            "*", f"explode({config.block_keys('fingerprint')}) AS block_key"
        )
        .join(index.hint("merge"), ["size", "block_key"])
        .filter(
            f"bit_count({diff_bits}) <= {config.radius} AND {first_matching_block} = shiftright(block_key, 32)"
        )
        .drop("block_key")
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    item_words = _hash_words(benchmark.select(item_key, "text").distinct()).selectExpr(
        "item", f"size(words) - {config.shingle_words - 1} AS size", "words"
    )
    item_shingles = materialize(_explode_shingles(item_words, config))
    shingle_count, item_count = item_shingles.selectExpr(
        "count(*)", "count_if(place = 0)"
    ).first()
    # The shingle count is an upper bound on the number of entries in any table derived from the benchmark.
    join_lookup = partial(sized_lookup, measured_bytes=shingle_count * ROW_BYTES)

    def idf_sql(item_frequency: str) -> str:
        return f"bigint(round({WEIGHT_STEP} * log2({2 * max(item_count, 1)} / {item_frequency})))"

    def with_weights(shingles: DataFrame, salt_column: str) -> DataFrame:
        joined = join_lookup(shingles, weights, "shingle", salt_column, "left")
        return joined.withColumn("weight", F.coalesce("weight", F.expr(idf_sql("1"))))

    weights = materialize(
        item_shingles.groupBy("shingle").agg(
            F.expr(f"{idf_sql('count(DISTINCT item)')} AS weight")
        )
    )
    items = materialize(
        _compute_fingerprints(with_weights(item_shingles, "item"), "item", "size")
    )
    min_weights = items.groupBy("size").agg(
        (F.min("mass") * config.threshold - ROUNDING_TOLERANCE).alias("needed")
    )
    shingles_by_size = with_weights(
        item_shingles.select("shingle", "size").distinct(), "size"
    )
    vocabulary = materialize(lookup_join(shingles_by_size, min_weights, "size"))

    texts = docs.select(doc_key(), "text")
    hits = join_lookup(
        _explode_shingles(_hash_words(texts), config), vocabulary, "shingle", "doc"
    )
    window_shingles = _explode_shingles(
        _find_candidate_windows(texts, hits, config), config
    )
    windows = materialize(
        _compute_fingerprints(
            with_weights(window_shingles, "doc"), "doc", "start", "size"
        )
    )
    # Deduplicate fingerprints so that an item leaked into many documents is looked up only once.
    neighbors = join_within_hamming_radius(
        windows.select("size", "fingerprint").distinct(), items, config
    )
    probe_key = F.struct("size", "fingerprint").alias("probe")
    match_key = F.struct("size", "item_print").alias("partner")
    pairs = salted_lookup_join(
        windows.select("*", probe_key),
        neighbors.select(probe_key, match_key),
        "probe",
        "doc",
    )
    item_bags = items.selectExpr(
        "item.item_id",
        "size",
        "fingerprint AS item_print",
        "bag AS item_bag",
        "mass AS item_mass",
    )
    candidates = join_lookup(
        pairs, item_bags.select("*", match_key).drop("size"), "partner", "doc"
    )

    intersection = "map_zip_with(bag, item_bag, (shingle, ours, theirs) -> least(nvl(ours, 0), nvl(theirs, 0)))"
    verified = (
        candidates.withColumn(
            "shared",
            F.expr(
                f"aggregate(map_values({intersection}), 0L, (total, own) -> total + own)"
            ),
        )
        .withColumn("similarity", F.expr("shared / (mass + item_mass - shared)"))
        .filter(F.col("similarity") >= config.threshold)
        .withColumn("distance", F.expr("bit_count(fingerprint ^ item_print)"))
    )
    best_match = (
        "max_by(struct(similarity, distance, start), struct(similarity, -start))"
    )
    return (
        verified.groupBy("doc", "item_id")
        .agg(F.expr(f"{best_match} AS best"))
        .select("doc", "item_id", "best.*")
    )


def _find_candidate_windows(
    texts: DataFrame, hits: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``doc, start, size, words`` for windows whose ``hits`` reach the minimum weight for items of that size."""
    starts = (
        hits.select("doc", "size", "needed", "place", "weight")
        .distinct()
        .withColumn("in_text", F.sum("weight").over(Window.partitionBy("doc", "size")))
        .filter("in_text >= needed")
        .selectExpr(
            "*", "explode(sequence(greatest(place - size + 1, 0), place)) AS start"
        )
        .groupBy("doc", "size", "needed", "start")
        .agg(F.sum("weight").alias("in_window"))
        .filter("in_window >= needed")
        .groupBy("doc")
        .agg(F.expr("collect_list(struct(start, size)) AS starts"))
    )
    candidate_docs = _hash_words(
        texts.join(materialize(starts), "doc").dropDuplicates(["doc"])
    )
    window_length = f"size + {config.shingle_words - 1}"
    return (
        candidate_docs.selectExpr("doc", "words", "inline(starts)")
        .filter(f"start = 0 OR start + {window_length} <= size(words)")
        .selectExpr(
            "doc", "start", "size", f"slice(words, start + 1, {window_length}) AS words"
        )
    )


def _hash_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, an array of word hashes."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return texts.withColumn(
        "words", F.transform(words, lambda word: F.xxhash64(word))
    ).drop("text")


def _explode_shingles(df: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` (a hashed word n-gram), with its offset in ``place``."""
    other_columns = [column for column in df.columns if column != "words"]
    width = config.shingle_words
    shifted_slices = ", ".join(
        f"slice(words, {n + 1}, greatest(size(words) - {width - 1}, 0))"
        for n in range(width)
    )
    ngrams = df.selectExpr(
        *other_columns, f"posexplode(arrays_zip({shifted_slices})) AS (place, run)"
    )
    return ngrams.select(*other_columns, "place", F.xxhash64("run").alias("shingle"))


def _compute_fingerprints(shingles: DataFrame, *keys: str) -> DataFrame:
    """Compute each key's summed weight per shingle (``bag``), total weight (``mass``) and SimHash ``fingerprint``."""
    shingle_weights = shingles.groupBy(*keys, "shingle").agg(
        F.sum("weight").alias("own")
    )
    bit_weights = [
        F.expr(f"sum(own * getbit(shingle, {bit})) AS votes_{bit}")
        for bit in range(FINGERPRINT_BITS)
    ]
    bag = F.expr("map_from_entries(collect_list(struct(shingle, own))) AS bag")
    totals = shingle_weights.groupBy(*keys).agg(
        bag, F.sum("own").alias("mass"), *bit_weights
    )
    simhash = " | ".join(
        f"if(2 * votes_{bit} > mass, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return totals.selectExpr(*keys, "bag", "mass", f"{simhash} AS fingerprint")
