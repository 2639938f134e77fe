"""Filter out documents whose tokenization metrics are outliers for their language.

Metrics are computed with published vocabularies. Markup, symbol runs, broken encodings and lists
lower the characters per token or the token entropy, or raise the share of byte-fallback tokens.
Typical values vary by language, script and text length, so the threshold on that side of each
metric is fitted to the corpus. The opposite threshold is deliberately loose: a text that quotes
another language has unusually high entropy without being low quality.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import join_doc_results, document_key
from tripmill.llm.text_measures import (
    FERTILITY_METRICS,
    NO_SCRIPT,
    compute_text_metrics,
)
from tripmill.llm.vocabularies import BroadcastVocabulary
from tripmill.storage.workspace import materialize

# Default bounds per metric, before fitting. Wide enough for prose in any script.
_PLAUSIBLE_RANGES = {
    "chars_per_token": (0.25, 10),
    "fallback_share": (0, 1),
    "token_entropy": (2, 20),
}

# Minimum standard deviation per metric, to avoid false outliers in low-variance peer groups.
_MIN_SPREAD = {"chars_per_token": 0.06, "fallback_share": 0.01, "token_entropy": 0.08}

# Peer group levels in fallback order, from most to least specific.
_PEER_LEVELS = ("language_peers", "script_peers", "corpus_peers")

_IQR_PER_SIGMA = 1.349
_LENGTH_CLASSES_PER_DOUBLING = 2


class QualityRules(NamedTuple):
    """Quality filter thresholds.

    A text needs at least ``min_words`` words, of which at most ``max_repeat_percent`` are repeated.

    No fertility metric may be more than ``sigmas`` robust standard deviations worse than the median
    of the text's peer group: the distinct texts of any length with the same language and script.
    A group smaller than ``min_peers`` falls back to all texts in the script, however few, so the
    only text in a script is its own baseline. A text with no script, such as one containing only
    symbols, is compared with the whole corpus.

    Entropy grows with length, so it is fitted to the nearest length bucket with at least
    ``min_peers`` peers, falling back to all peers, and adjusted for the text's own length.
    """

    vocabularies: Sequence[str] = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    min_words: int = 10
    max_repeat_percent: int = 20
    sigmas: float = 5.0
    min_peers: int = 30


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the text metrics, ``base_failed``, ``out_of_band`` (the failing metrics) and ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by five-word windows that repeat within the text.

    A null text has no words and fails. A null ``lang`` is treated as a separate language, ids may
    be null, and duplicate rows get the same result. Invalid UTF-8 is decoded as U+FFFD.
    """
    return join_doc_results(docs, _evaluate_rules(docs, rules), _doc_key_with_lang())


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, unchanged."""
    return join_doc_results(
        docs,
        _evaluate_rules(docs, rules).filter("kept").select("key"),
        _doc_key_with_lang(),
        "inner",
    )


def _doc_key_with_lang() -> Column:
    return document_key().withField("lang", F.col("lang"))


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    vocabularies = [
        BroadcastVocabulary(docs.sparkSession, path) for path in rules.vocabularies
    ]
    metrics = compute_text_metrics("text", vocabularies).alias("measures")
    metrics_df = docs.select(_doc_key_with_lang().alias("key"), metrics).select(
        "key", "measures.*"
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    metrics_df = materialize(metrics_df.dropDuplicates(["key"])).withColumn(
        "base_failed", base_failed
    )

    enriched_df = metrics_df.withColumn("kind", _text_category())
    enriched_df = enriched_df.join(
        materialize(_peer_stats_by_category(enriched_df, rules)), "kind", "left"
    )
    violations = [
        F.when(~_is_within_bounds(metric, rules), F.lit(metric))
        for metric in FERTILITY_METRICS
    ]
    out_of_band = F.array_compact(F.array(*violations)).alias("out_of_band")
    is_kept = ~F.col("base_failed") & (F.size("out_of_band") == 0)
    return enriched_df.select(*metrics_df.columns, out_of_band).withColumn(
        "kept", is_kept
    )


def _text_category() -> Column:
    length_bucket = F.floor(_LENGTH_CLASSES_PER_DOUBLING * F.log2(F.col("n_words") + 1))
    return F.struct(
        F.col("key.lang").alias("lang"), "script", length_bucket.alias("length")
    )


def _peer_group_key(level: str) -> Column:
    return F.struct(
        F.lit(level).alias("level"),
        F.when(F.lit(level == "language_peers"), F.col("kind.lang")).alias("lang"),
        F.when(F.lit(level != "corpus_peers"), F.col("kind.script")).alias("script"),
    )


def _peer_stats_by_category(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each category's peer statistics, ``pooled`` and for the ``nearest`` length bucket."""

    def with_length_distance(bucket_stats: Column) -> Column:
        return F.struct(
            F.abs(bucket_stats["length"] - F.col("kind.length")),
            bucket_stats.alias("fit"),
        )

    categories_df = metrics_df.select("kind").distinct()
    quartiles_df = materialize(_compute_peer_quartiles(metrics_df, rules))
    for level in _PEER_LEVELS:
        categories_df = categories_df.withColumn("peers", _peer_group_key(level)).join(
            quartiles_df.withColumnRenamed("fits", level), "peers", "left"
        )
    peer_stats = F.coalesce(*_PEER_LEVELS)
    pooled = peer_stats["pooled"]
    nearest = F.array_min(F.transform(peer_stats["classes"], with_length_distance))[
        "fit"
    ]
    nearest = F.coalesce(nearest, pooled)
    return categories_df.select(
        "kind", pooled.alias("pooled"), nearest.alias("nearest")
    )


def _compute_peer_quartiles(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each peer group's quartiles, overall and per length bucket with enough texts.

    Duplicates are counted once so that they cannot skew the baseline.
    """

    def quartiles(col_name: str) -> Column:
        # Exact percentiles keep a count per distinct value, so round to limit the cardinality.
        return F.percentile(F.round(col_name, 3), [0.25, 0.5, 0.75]).alias(col_name)

    samples_df = (
        metrics_df.filter(~F.col("base_failed"))
        .withColumns(
            {
                "token_entropy": _asymptotic_entropy(),
                "log_tokens": F.log(_estimate_token_count()),
            }
        )
        .withColumn("peers", F.explode(F.array(*map(_peer_group_key, _PEER_LEVELS))))
        .filter(~F.col("peers.script").eqNullSafe(NO_SCRIPT))
        .select("peers", "kind.length", "log_tokens", *FERTILITY_METRICS)
        .distinct()
        .withColumn("length", F.explode(F.array("length", F.lit(None))))
    )
    count = F.count("*").alias("count")
    stats = F.struct(
        "length", count, quartiles("log_tokens"), *map(quartiles, FERTILITY_METRICS)
    )
    stats_df = samples_df.groupBy("peers", "length").agg(stats.alias("fit"))
    is_pooled = F.isnull("length")
    is_fallback = is_pooled & (F.col("peers.level") != "language_peers")
    peer_stats = F.struct(
        F.first(F.when(is_pooled, F.col("fit")), ignorenulls=True).alias("pooled"),
        F.collect_list(F.when(~is_pooled, F.col("fit"))).alias("classes"),
    )
    eligible_df = stats_df.filter((F.col("fit.count") >= rules.min_peers) | is_fallback)
    return eligible_df.groupBy("peers").agg(peer_stats.alias("fits"))


def _estimate_token_count() -> Column:
    return F.greatest(F.try_divide("word_chars", "chars_per_token"), F.lit(1.0))


def _expected_entropy(n_tokens: Column, asymptotic_entropy: Column) -> Column:
    """Estimate the entropy of ``n_tokens`` tokens: about log2(n) at first, then levelling off."""
    return -F.log2(F.pow(2.0, -asymptotic_entropy) + 1 / n_tokens)


def _asymptotic_entropy() -> Column:
    """Extrapolate a text's entropy to infinite length by inverting ``_expected_entropy``."""
    epsilon = F.lit(2.0 ** -_PLAUSIBLE_RANGES["token_entropy"][1])
    return -F.log2(
        F.greatest(
            F.pow(2.0, -F.col("token_entropy")) - 1 / _estimate_token_count(), epsilon
        )
    )


def _is_within_bounds(metric: str, rules: QualityRules) -> Column:
    stats = F.col("nearest" if metric == "token_entropy" else "pooled")
    median_tokens = F.exp(stats["log_tokens"][1])
    q1, median, q3 = (stats[metric][quartile] for quartile in range(3))
    if metric == "token_entropy":
        q1 = _expected_entropy(median_tokens, q1)
        q3 = _expected_entropy(median_tokens, q3)
        median = _expected_entropy(_estimate_token_count(), median)
    # The metrics are means over tokens, so variance is higher for texts shorter than their peers.
    length_factor = F.sqrt(
        F.greatest(median_tokens / _estimate_token_count(), F.lit(1.0))
    )
    stddev = length_factor * (q3 - q1) / _IQR_PER_SIGMA
    tolerance = rules.sigmas * F.greatest(stddev, F.lit(_MIN_SPREAD[metric]))

    value, (low, high) = F.col(metric), _PLAUSIBLE_RANGES[metric]
    bounds = (
        (low, median + tolerance)
        if metric == "fallback_share"
        else (median - tolerance, high)
    )
    # A small peer group may be entirely low quality, so also enforce the default bounds.
    is_plausible = (F.zeroifnull(stats["count"]) >= rules.min_peers) | value.between(
        low, high
    )
    # Peer statistics can only be null for texts that fail the base rules.
    return is_plausible & (stats.isNull() | value.between(*bounds))
