"""Score documents with a GRU language model trained on the corpus itself.

Text is tokenised on ASCII whitespace, with A-Z lowercased and one EOS token per document. The
network predicts *symbols*: each frequent word has a dedicated symbol, and the rest are hashed into
shared symbols. Within a symbol, a word's probability is based on its exact training count:

    P(word | context) = P(class | context) P(symbol | class, context) (count + 1) / mass(symbol)

The network is small and fixed in size. The counts grow with the corpus and stay in a DataFrame.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm import arrays, gru
from tripmill.llm.corpus import (
    join_doc_results,
    apply_arrow_udf,
    document_key,
    text_bytes,
    with_struct_fields,
)
from tripmill.llm.ordering import uniform
from tripmill.llm.units import BY_SPACE_LOWERED, WordSequences
from tripmill.storage.workspace import materialize

# Tokenisation needs about 20x the input size in working memory.
_CHUNK_BYTES = 2**20
_STREAM_TOKENS = 2**22
_COUNT_BATCH_SIZE = 2**19

# Corpus fractions at which per-task weights are averaged. They diverge fastest early in training.
_AVERAGING_POINTS = (0, 1 / 16, 1 / 4, 1)


class Architecture(NamedTuple):
    """Hidden size, output classes, symbols per class, time steps per window and learning rate."""

    width: int = 16
    classes: int = 24
    members: int = 24
    steps: int = 16
    learning_rate: float = 0.03


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` has (word, count) for all words; totals include EOS tokens."""

    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    own_symbols: pa.Array
    mass: np.ndarray
    weights: gru.Weights
    steps: int


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens, and train the network on every row once per epoch.

    Each task trains a replica on its partition, and Spark averages the replicas. The weights
    therefore depend on the partitioning; the counts do not. Null text is treated as empty, and
    duplicate rows are all counted. Empty input yields a uniform distribution over symbols.
    """
    texts = docs.select(text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    token_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_eos = F.octet_length("word") == 0
    totals = token_counts.agg(
        F.sum(F.when(is_eos, F.col("count"))), F.sum("count"), F.count("*")
    )
    num_docs, num_tokens, vocab_size = (total or 0 for total in totals.first())

    counts = token_counts.filter(~is_eos)
    shape = (architecture.classes, architecture.members)
    symbol_vocab = _get_top_words(counts, shape[0] * shape[1] // 2 - 1)[
        "word"
    ].combine_chunks()
    mass = _smoothed_symbol_counts(counts, symbol_vocab, shape[0] * shape[1], num_docs)
    weights = gru.init_weights(mass.reshape(shape), architecture.width, seed)
    model = LanguageModel(
        counts,
        num_docs,
        num_tokens,
        vocab_size,
        symbol_vocab,
        mass,
        weights,
        architecture.steps,
    )
    for epoch in range(epochs):
        split_key = uniform(seed + epoch, "text")
        for stage, (low, high) in enumerate(pairwise(_AVERAGING_POINTS)):
            stage_texts = texts.filter((split_key >= low) & (split_key < high))
            learning_rate = architecture.learning_rate / (1 + stage)
            model = model._replace(
                weights=_train_and_average(stage_texts, model, learning_rate)
            )
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = 2**18
) -> DataFrame:
    """Add each document's total log10 probability as ``score``, plus reference metrics.

    These are ``n_tokens``, ``n_known`` (tokens seen in training), and ``base_score`` (a unigram
    baseline with add-one smoothing). Counts for up to ``max_broadcast_words`` of the most frequent
    words are broadcast and the rest are joined; this limit does not affect the result.

    Null text is scored as a lone EOS token. Scores depend only on the text, not on the id.
    """
    top_words = docs.sparkSession.sparkContext.broadcast(
        _get_top_words(model.counts, max_broadcast_words)
    )
    task_model = model._replace(counts=None)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _score_texts(texts, task_model, top_words.value)
            for texts in batches
            if len(texts)
        )

    schema = "n_tokens long, n_known long, log_counts double, log_symbols double, rare array<binary>"
    keyed = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    scored = with_struct_fields(
        keyed, apply_arrow_udf(score_batches, schema, F.col("text"))
    ).drop("text")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_stats = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log")
    log_total = log10(model.tokens + model.distinct_tokens + 1)
    scores = scored.join(rare_stats, "row", "left").select(
        "key",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    )
    return join_doc_results(docs, scores.dropDuplicates(["key"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition. The empty word represents EOS."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            by_word.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for texts in arrays.split_batches(
        (batch["text"] for batch in batches), _CHUNK_BYTES
    ):
        word_ids, vocab = WordSequences(texts, BY_SPACE_LOWERED).numbered()
        buffer.append(pa.table({"word": vocab, "count": np.bincount(word_ids)}))
        buffer.append(pa.table({"word": [b""], "count": [len(texts)]}))
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` most frequent words of at most 64 bytes, to bound broadcast size."""
    short_words = counts.filter(F.octet_length("word") <= 64)
    # There are at most sqrt(2 * tokens) distinct counts, so the unpartitioned window stays small.
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    ranked = histogram.withColumn(
        "rank", F.sum("words").over(Window.orderBy(F.desc("count")))
    )
    count_cutoff = (
        ranked.filter(F.col("rank") > limit).agg(F.max("count")).first()[0] or 0
    )
    top_words = short_words.filter(F.col("count") > count_cutoff).toArrow()
    return top_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()


def _encode_words(
    words: pa.Array, symbol_vocab: pa.Array, num_symbols: int
) -> np.ndarray:
    """Map words to symbol ids.

    Words outside ``symbol_vocab`` are hashed on their first two bytes and any trailing
    punctuation (a last byte below ASCII "0").
    """
    data, offsets = arrays.to_byte_buffer(words)
    first, last = offsets[:-1], offsets[1:] - 1
    punctuation = np.where(data[last] < ord("0"), data[last], 0)
    hash_keys = data[first].astype(np.uint64) << 16 | punctuation.astype(np.uint64) << 8
    hash_keys |= data[np.minimum(first + 1, last)]
    hashed_ids = len(symbol_vocab) + arrays.mix64(hash_keys) % (
        num_symbols - len(symbol_vocab) - 1
    )
    vocab_ids = pc.index_in(words, symbol_vocab).fill_null(-1).to_numpy()
    symbols = 1 + np.where(vocab_ids < 0, hashed_ids.view(np.int64), vocab_ids)
    return symbols.astype(np.min_scalar_type(num_symbols))


def _smoothed_symbol_counts(
    counts: DataFrame, symbol_vocab: pa.Array, num_symbols: int, num_docs: int
) -> np.ndarray:
    """Sum add-one smoothed word counts per symbol. Shared symbols reserve 1 for unseen words."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            yield pa.array(_encode_words(words, symbol_vocab, num_symbols), pa.int32())

    encoded = counts.withColumn(
        "symbol", apply_arrow_udf(encode_batches, "int", F.col("word"))
    )
    mass = (np.arange(num_symbols) > len(symbol_vocab)).astype(float)
    mass[gru.EOS_SYMBOL] = num_docs + 1
    for symbol, total in (
        encoded.groupBy("symbol").agg(F.sum(F.col("count") + 1)).collect()
    ):
        mass[symbol] += total
    return mass


def _build_symbol_stream(
    words: WordSequences, word_ids: np.ndarray, vocab: pa.Array, model: LanguageModel
) -> np.ndarray:
    symbols = _encode_words(vocab, model.own_symbols, len(model.mass))
    return np.insert(symbols[word_ids], words.bounds[1:], gru.EOS_SYMBOL)


def _train_and_average(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> gru.Weights:
    """Train one replica per partition and average their parameters, weighted by token count."""
    task_model = model._replace(counts=None)

    def iter_symbol_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in arrays.split_batches(
            (batch["text"] for batch in batches), _CHUNK_BYTES
        ):
            words = WordSequences(chunk, BY_SPACE_LOWERED)
            yield _build_symbol_stream(words, *words.numbered(), task_model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {name: values.copy() for name, values in task_model.weights.items()}
        streams = arrays.coalesce_arrays(iter_symbol_streams(batches), _STREAM_TOKENS)
        tokens_seen = gru.train(weights, streams, task_model.steps, learning_rate)
        if tokens_seen:
            flat_weights = np.concatenate(
                [values.ravel() for values in weights.values()]
            )
            yield pa.record_batch({"seen": [tokens_seen], "values": [flat_weights]})

    averages = (
        texts.mapInArrow(train_partition, "seen long, values array<float>")
        .select("seen", F.posexplode("values").alias("index", "value"))
        .groupBy("index")
        .agg(
            (
                F.sum(F.col("value").cast("double") * F.col("seen")) / F.sum("seen")
            ).alias("value")
        )
        .toArrow()
    )
    if not len(averages):
        return model.weights
    flat_weights = averages.sort_by("index")["value"].to_numpy().astype(np.float32)
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in model.weights.values()])
    )
    pairs = zip(model.weights.items(), parts)
    return {name: part.reshape(old.shape) for (name, old), part in pairs}


def _score_texts(
    texts: pa.Array, model: LanguageModel, top_words: pa.Table
) -> pa.Array:
    """Compute partial scores, listing words outside ``top_words`` in ``rare`` for a later join."""
    streams, stats = [], []
    for chunk in arrays.split_batches([texts], _CHUNK_BYTES):
        words = WordSequences(chunk, BY_SPACE_LOWERED)
        word_ids, vocab = words.numbered()
        streams.append(_build_symbol_stream(words, word_ids, vocab, model))
        stats.append(
            _look_up_word_counts(words, word_ids, vocab, top_words, model.documents)
        )

    symbols = np.concatenate(streams)
    stats = pa.concat_batches(stats)
    log_probs = gru.log_probabilities(model.weights, symbols, model.steps)
    log_probs -= np.log(model.mass).astype(log_probs.dtype)[symbols]
    offsets = arrays.lengths_to_offsets(stats["n_tokens"].to_numpy())
    totals = [
        log_probs[start:end].sum(dtype=float) / np.log(10)
        for start, end in pairwise(offsets)
    ]
    return stats.add_column(3, "log_symbols", pa.array(totals)).to_struct_array()


def _look_up_word_counts(
    words: WordSequences,
    word_ids: np.ndarray,
    vocab: pa.Array,
    top_words: pa.Table,
    num_docs: int,
) -> pa.RecordBatch:
    counts = (
        top_words["count"]
        .take(pc.index_in(vocab, top_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    sizes = np.diff(words.bounds)
    rare_indices = np.flatnonzero((counts == 0)[word_ids])
    rare_offsets = np.searchsorted(rare_indices, words.bounds)
    log_counts = np.bincount(
        arrays.segment_ids(sizes), np.log10(counts + 1)[word_ids], len(sizes)
    )
    return pa.record_batch(
        {
            "n_tokens": sizes + 1,
            "n_known": sizes - np.diff(rare_offsets) + (num_docs > 0),
            "log_counts": log_counts + log10(num_docs + 1),
            "rare": arrays.to_list_array(
                vocab.take(word_ids[rare_indices]), rare_offsets
            ),
        }
    )
