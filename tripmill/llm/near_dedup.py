"""Near-duplicate detection using bottom-k sketches from a single hash function.

Exact duplicates are collapsed into one *node*. An inverted index of sketch values yields candidate
pairs, the bottom-k sketch of their union estimates their similarity (Broder, "On the Resemblance
and Containment of Documents", 1997), and the remaining pairs are verified on full shingle sets.

Long posting lists are never expanded into pairs. Nodes that could match through long lists alone
are flagged as ``crowded``. These use an exact prefix-filter join on their rarest shingles (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each is first verified
against one pivot per list, and then only against the members still outside its component.
"""

from itertools import accumulate
from math import comb
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import (
    join_doc_results,
    document_key,
    doc_id_from_key,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from tripmill.llm.shingles import count_common_shingles, bottom_k_sketch
from tripmill.operators.components import connected_components
from tripmill.storage.workspace import materialize

# False-negative probability of the sketch filter for a pair exactly at the similarity threshold.
MISS_PROBABILITY = 1e-9


class SimilarityConfig(NamedTuple):
    """Texts match if the Jaccard similarity of their ``words``-word shingles reaches ``percent``.

    ``sketch_size`` and ``long_list`` (the longest posting list to expand) only tune performance.
    """

    percent: int = 80
    words: int = 5
    sketch_size: int = 64
    long_list: int = 32


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum doc_id in the connected component.

    Text that is null or has no words has no shingles and matches nothing. Ids need not be unique,
    as rows are matched on text. Null ids are ignored; a component with only null ids gets null.
    """
    groups = _find_duplicate_groups(docs, similarity).select(
        F.col("content").alias("key"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key(F.col("root")).alias("component_id"),
    )
    return join_doc_results(docs, groups, _content())


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the lowest id.

    Null ids sort last, and ties are broken by text hash. Documents without words are all kept.
    """
    representatives = _find_duplicate_groups(docs, similarity).filter(
        F.col("node") == F.col("root")
    )
    key = unique_column_name(docs, "_key")
    distinct_docs = docs.withColumn(key, document_key()).dropDuplicates([key])
    return distinct_docs.join(
        representatives.select(F.col("node").alias(key)), key, "left_semi"
    ).drop(key)


def _content() -> Column:
    """Build the exact-deduplication key. Each document without words gets its own key."""
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
    digest = F.unhex(F.sha2(text_bytes(), 256))
    return F.struct(
        digest.alias("digest"), F.when(~has_words, document_key()).alias("alone")
    )


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each distinct ``content`` to a near-duplicate group.

    Each row has the shingle count (``size``), the minimum document key with that content
    (``node``) and the minimum key in its group (``root``).
    """
    if not 0 < similarity.percent <= 100 or _min_sketch_overlap(similarity) < 1:
        raise ValueError("Need a percentage that the sketches are large enough for")
    texts = docs.select(
        document_key().alias("node"),
        _content().alias("content"),
        text_bytes().alias("text"),
    )
    sketch = bottom_k_sketch(F.col("text"), similarity.words, similarity.sketch_size)
    by_content = with_struct_fields(texts, sketch).groupBy("content", "size")
    nodes = materialize(
        by_content.agg(F.min("node").alias("node"), F.first("hashes").alias("hashes"))
    )
    return _with_root(
        nodes, _find_component_roots(nodes, texts.drop("content"), similarity)
    )


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each node that is connected to a smaller node."""
    overlaps = materialize(_find_candidate_pairs(nodes, similarity))
    candidates = materialize(_filter_by_sketch(overlaps, nodes, similarity))
    crowded = overlaps.filter(F.isnull("other"))
    sets = materialize(_load_shingle_sets(texts, candidates, crowded, similarity))
    prefix_index = materialize(_build_prefix_index(sets, similarity))

    pivot_pairs = prefix_index.filter(_is_candidate_pair(similarity)).select(
        "node", "other"
    )
    roots = connected_components(
        _verify(candidates.union(pivot_pairs).distinct(), sets, similarity)
    )
    remaining_pairs = materialize(
        _find_cross_component_pairs(prefix_index, roots, similarity)
    )
    if remaining_pairs.isEmpty():
        return roots
    edges = _verify(remaining_pairs, sets, similarity)
    return connected_components(
        edges.unionByName(roots.withColumnRenamed("root", "other"))
    )


def _min_sketch_overlap(similarity: SimilarityConfig) -> int:
    """Return a high-probability lower bound on shared values in a matching pair's union sketch."""
    size = similarity.sketch_size
    threshold = similarity.percent / 100
    pmf = (
        comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
        for n in range(size + 1)
    )
    return sum(cdf <= MISS_PROBABILITY for cdf in accumulate(pmf))


def _required_overlap(values: Column, similarity: SimilarityConfig) -> Column:
    """Adjust ``_min_sketch_overlap`` for partially filled sketches, which hold their entire set."""
    return F.least(
        F.lit(_min_sketch_overlap(similarity)),
        F.ceil(values * similarity.percent / 100),
    )


def _find_candidate_pairs(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each node with the smaller nodes that share enough posting lists with it.

    Nodes that could match through long lists alone also get a row with a null ``other``.
    Long lists are assumed to contain every other node, so they are never expanded into pairs. No
    lookup is needed either: a node's long-list count is its sketch size minus its short-list count.
    """
    postings = nodes.select("node", F.explode("hashes").alias("value"))
    posting_window = Window.partitionBy("value").orderBy("node")
    full_window = posting_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One entry past the limit identifies a long list. Spark drops the rest before the shuffle.
    short_list_pairs = (
        postings.withColumn("place", F.row_number().over(posting_window))
        .filter(F.col("place") <= similarity.long_list + 1)
        .withColumn("members", F.collect_list("node").over(full_window))
        .filter(F.size("members") <= similarity.long_list)
        .select("node", F.explode(F.slice("members", 1, F.col("place"))).alias("other"))
        .withColumn("other", F.nullif("other", "node"))
    )
    sketch_sizes = nodes.select("node", F.size("hashes").alias("values")).filter(
        F.col("values") > 0
    )

    combined = short_list_pairs.unionByName(
        sketch_sizes, allowMissingColumns=True
    ).repartition("node")
    pair_counts = combined.groupBy("node", "other").agg(
        F.count("other").alias("short"),
        (F.max("values") - F.count_if(F.isnull("values"))).alias("long"),
        F.max("values").alias("values"),
    )
    node_window = Window.partitionBy("node")
    max_overlap = F.col("short") + F.max("long").over(node_window)
    is_candidate = max_overlap >= _required_overlap(
        F.max("values").over(node_window), similarity
    )
    return (
        pair_counts.withColumn("enough", is_candidate)
        .filter("enough")
        .select("node", "other")
    )


def _filter_by_sketch(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that pass the set-size filter and the union-sketch overlap filter."""
    merged = F.sort_array(F.array_union("hashes", "other_hashes"))
    union_sketch = F.slice(merged, 1, similarity.sketch_size)
    overlap = F.size(
        F.array_intersect("union", F.array_intersect("hashes", "other_hashes"))
    )
    size_cols = ("size", "other_size")
    return (
        _join_pair_fields(pairs, nodes, "size", "hashes")
        .filter(
            100 * F.least(*size_cols) >= similarity.percent * F.greatest(*size_cols)
        )
        .withColumn("union", union_sketch)
        .filter(overlap >= _required_overlap(F.size("union"), similarity))
        .select("node", "other")
    )


def _load_shingle_sets(
    texts: DataFrame,
    candidates: DataFrame,
    crowded: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Load text and set size for nodes to verify, plus all shingle hashes for ``crowded`` nodes."""
    paired_nodes = candidates.select(F.explode(F.array("node", "other")), F.lit(False))
    required_nodes = crowded.select("node", F.lit(True).alias("crowded")).union(
        paired_nodes
    )
    flags = required_nodes.groupBy("node").agg(F.bool_or("crowded").alias("crowded"))
    node_texts = texts.dropDuplicates(["node"]).join(flags, "node")
    hashed = with_struct_fields(
        node_texts, bottom_k_sketch(F.col("text"), similarity.words)
    )
    return hashed.withColumn("hashes", F.when(F.col("crowded"), F.col("hashes")))


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold."""
    overlap = count_common_shingles(
        F.col("text"), F.col("other_text"), similarity.words
    )
    compared = _join_pair_fields(pairs, sets, "size", "text").withColumn(
        "common", overlap
    )
    matches = compared.filter(
        _meets_jaccard_threshold(F.col("common"), "other_size", similarity)
    )
    return matches.select("node", "other")


def _meets_jaccard_threshold(
    overlap: Column, other_size_col: str, similarity: SimilarityConfig
) -> Column:
    return 100 * overlap >= similarity.percent * (
        F.col("size") + F.col(other_size_col) - overlap
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index that lists any two matching nodes under their rarest shared shingle.

    ``rest`` is the node's suffix length from that shingle, an upper bound on the overlap. Each
    entry also has its posting list's pivot as ``other``: the member with the smallest fraction of
    rarer shingles.
    """
    shingles = sets.select("node", "size", F.explode("hashes").alias("value"))
    counts = materialize(shingles.groupBy("value").count().filter(F.col("count") > 1))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "value")
    postings = materialize(
        shingles.join(counts, "value")
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("rest") >= similarity.percent * F.col("size"))
        .drop("count")
    )
    pivot = F.max(F.struct(F.col("rest") / F.col("size"), "node", "size", "rest"))
    list_stats = postings.groupBy("value").agg(
        pivot.alias("pivot"), F.min("size").alias("least_size")
    )
    pivots = list_stats.select(
        "value", "least_size", "pivot.node", "pivot.size", "pivot.rest"
    )
    with_pivots = postings.join(
        materialize(_rename_as_other(pivots, "size", "rest")), "value"
    )
    return with_pivots.filter(
        _meets_jaccard_threshold(F.col("rest"), "least_size", similarity)
    )


def _find_cross_component_pairs(
    prefix_index: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each node outside its pivot's component with candidates from the same posting list."""
    with_roots = materialize(_with_pair_roots(prefix_index, roots))
    fields = ("size", "rest", "root")
    members = with_roots.select("value", "node", *fields)
    unmatched = with_roots.filter(F.col("root") != F.col("other_root")).select(
        members.columns
    )
    joined = unmatched.join(_rename_as_other(members, *fields), "value")
    pairs = joined.filter(
        (F.col("root") != F.col("other_root")) & _is_candidate_pair(similarity)
    )
    node_cols = ("node", "other")
    return pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    ).distinct()


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    can_match = _meets_jaccard_threshold(
        F.least("rest", "other_rest"), "other_size", similarity
    )
    return (F.col("node") != F.col("other")) & can_match


def _rename_as_other(rows: DataFrame, *fields: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {"node": "other"} | {name: f"other_{name}" for name in fields}
    )


def _join_pair_fields(pairs: DataFrame, nodes: DataFrame, *fields: str) -> DataFrame:
    """Add ``fields`` for both nodes. The skewed side is joined first, while the rows are narrow."""
    node_fields = nodes.select("node", *fields)
    return pairs.join(_rename_as_other(node_fields, *fields), "other").join(
        node_fields, "node"
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _with_pair_roots(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = _with_root(pairs, roots).join(
        _rename_as_other(roots, "root"), "other", "left"
    )
    return joined.withColumn("other_root", F.coalesce("other_root", "other"))
