"""Mix sources with temperature sampling, filling a token budget from shuffled document blocks.

A source's weight is its share of the tokens raised to an exponent, normalised: 1 keeps the original
proportions, and 0 weights all sources equally. Only built-in DataFrame functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import join_doc_results, document_key
from tripmill.llm.ordering import with_running_total, exclusive_prefix_sum, uniform
from tripmill.storage.workspace import materialize

# A single aggregation over the sources evaluates every midpoint six bisection steps could need.
_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4


class MixTarget(NamedTuple):
    """Target entropy, repetition limit and token budget for the mixture.

    ``entropy`` is the entropy of the source weights relative to a uniform distribution. It is not
    reached if that would repeat a source more than ``max_epochs`` times. ``budget`` is the
    number of tokens to sample, as a multiple of the corpus size.
    """

    entropy: float = 0.999
    max_epochs: float = 2.0
    budget: float = 1.0


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 2**14,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each ``source`` fills its weighted share of the token budget.

    A source's documents are hashed into blocks of about ``block_tokens``. Each epoch iterates over
    the blocks in a new seeded order until the source's budget is reached; the last document may
    exceed it. Returns one row per sample, with ``exponent``, the source's ``weight``, the
    zero-based ``epoch`` and the ``token_offset`` in the source's stream. ``tokens`` is the token
    count of a document and defaults to its word count.

    Null is treated as a regular source, and ids may be null. Documents without tokens are never
    sampled. Rows with the same id, text and source are all counted and are sampled together.
    """
    if not 0 < target.budget <= target.max_epochs:
        raise ValueError("The budget must be positive and no more than max_epochs")
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    key = F.struct(document_key().alias("document"), F.struct("source").alias("source"))
    row_tokens = docs.select(key.alias("key"), tokens.cast("long").alias("tokens"))
    doc_tokens = row_tokens.groupBy("key").agg(F.sum("tokens").alias("tokens"))
    nonempty_docs = materialize(
        doc_tokens.filter(F.col("tokens") > 0).select("*", "key.source")
    )

    sources = materialize(
        nonempty_docs.groupBy("source").agg(F.sum("tokens").alias("size"))
    )
    budget = (sources.agg(F.sum("size")).first()[0] or 0) * target.budget
    weights = _weights(sources, _bisect_exponent(sources, target), budget)

    block_id = F.pmod(
        F.xxhash64(F.lit(seed), "key"), F.ceil(F.col("size") / block_tokens)
    )
    doc_blocks = (
        nonempty_docs.join(sources, "source").withColumn("block", block_id).drop("size")
    )
    schedule = _schedule_blocks(doc_blocks, weights, int(budget / block_tokens), seed)

    block_window = Window.partitionBy("source", "block").orderBy(
        uniform(seed, "key"), "key"
    )
    samples = (
        doc_blocks.withColumn(
            "in_block", exclusive_prefix_sum(F.col("tokens"), block_window)
        )
        .join(schedule, ["source", "block"])
        .withColumn("token_offset", F.col("origin") + F.col("in_block"))
        .filter(F.col("token_offset") < F.col("budget"))
        .select("key", "exponent", "weight", "epoch", "token_offset")
    )
    return join_doc_results(docs, samples, key, "inner")


def _bisect_exponent(sources: DataFrame, target: MixTarget) -> float:
    """Find the smallest exponent within the entropy and epoch limits, or 1 if there is none.

    Both metrics decrease as the exponent increases, so the feasible exponents form an interval.
    """
    low = 0.0
    high = 1.0
    num_steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        step_size = (high - low) / num_steps
        exponent = low + F.col("step") * step_size
        grid = sources.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(num_steps)))
        )
        mass = F.pow("size", exponent)
        entropy = F.log(F.sum(mass)) - F.sum(mass * F.log(mass)) / F.sum(mass)
        epochs = (
            F.max(mass / F.col("size")) / F.sum(mass) * F.sum("size") * target.budget
        )
        is_feasible = (entropy <= target.entropy * F.log(F.count("*"))) & (
            epochs <= target.max_epochs
        )
        results = grid.groupBy("step").agg(is_feasible.alias("allowed"))
        min_step = results.filter("allowed").agg(F.min("step")).first()[0]
        if not min_step:
            return high if min_step is None else low
        low, high = low + (min_step - 1) * step_size, low + min_step * step_size
    return high


def _weights(sources: DataFrame, exponent: float, budget: float) -> DataFrame:
    mass = F.pow("size", exponent)
    weight = mass / (sources.agg(F.sum(mass)).first()[0] or 1.0)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget),
        }
    )


def _schedule_blocks(
    doc_blocks: DataFrame, weights: DataFrame, estimated_rows: int, seed: int
) -> DataFrame:
    """Return one row per block and epoch, with its offset in the source's stream as ``origin``."""
    blocks = doc_blocks.groupBy("source", "block").agg(
        F.sum("tokens").alias("block_size")
    )
    last_epoch = F.greatest(F.ceil(F.col("budget") / F.col("size")) - 1, F.lit(0)).cast(
        "int"
    )
    block_epochs = blocks.join(weights, "source").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    permuted = with_running_total(
        block_epochs,
        "in_epoch",
        estimated_rows,
        uniform(seed, "source", "epoch", "block"),
        within=["source", "epoch"],
        ties=["block"],
        weight=F.col("block_size"),
    )
    return permuted.withColumn(
        "origin", F.col("epoch") * F.col("size") + F.col("in_epoch")
    )
