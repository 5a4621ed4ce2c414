"""Near-duplicate detection with an exact Jaccard join on word shingles, indexed by a token-group matrix.

Based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (VLDB 2021). Similar sets
are grouped, and each group stores the union of its tokens. A set's overlap with that union is an upper
bound on its overlap with any member, so groups that fail this bound are pruned before verification.

- A *token* is the 64-bit hash of a shingle. Tokens unique to one document count towards its size but
  are then dropped, and a document with too many of them cannot match any other.
- Documents with identical shingle sets collapse into a single *node*.
- A *family* holds the nodes with the same min and max hashes, and is split into *groups* of bounded size.
- The nodes that match their family's *leader* form its *core*. A core is known to be connected, so a set
  that matches the leader can skip the other members. Large near-duplicate clusters thus take linear work.

Grouping only affects how many pairs are compared. The components are those of the full similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import with_column_evaluated_once
from gatetally.llm.batches import (
    TokenizedTexts,
    expand_counts,
    sizes_to_offsets,
    is_run_start,
    run_starts,
    mix_hash64,
)
from gatetally.llm.blocks import BLOCK_BYTES, DocumentBlocks, HashFrequencies
from gatetally.llm.corpus import HOT_KEY_ROWS, Corpus, id_rank, int_divide, stored
from gatetally.operators.components import connected_components
from gatetally.operators.skew import salted_join
from gatetally.storage import temporary_folder

GROUP_TOKENS = 32_768

# Fixed per-member overhead, in tokens, which bounds the number of members in a group.
_MEMBER_TOKENS = 64
_GROUPS_PER_SLICE = 16
_GROUP = ["family", "core", "part"]
_SETS = (
    "key bigint, doc_id bigint, size bigint, node binary, family bigint, centrality double, reach bigint, "
    "tokens array<bigint>"
)


def find_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    group_tokens: int = GROUP_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``words`` consecutive words,
    or all the words of a shorter text. Returns ``doc_id``, ``n_shingles`` and ``component_id`` for each
    row. The component id is the smallest id in the component, and is NULL only if all its ids are NULL.

    NULL, empty and blank texts have no shingles and never match; long texts are not truncated. Duplicate
    rows match on their text; sharing an id is not a match. Other columns are ignored, and empty input
    gives empty output. ``group_tokens`` and ``block_bytes`` only affect performance.
    """
    members = _find_components(
        Corpus.of(documents), words, percent, group_tokens, block_bytes
    )
    return members.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_copies(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    corpus = Corpus.of(documents)
    members = _find_components(corpus, words, percent, GROUP_TOKENS, BLOCK_BYTES)
    return corpus.without(members.filter(F.col("key") != F.col("first.key")))


def similar_pairs(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    group_tokens: int = GROUP_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all ``find_near_duplicates`` edges between distinct shingle sets, and the document-to-set mapping.

    A set is identified by its smallest document id. The first DataFrame has ``left_id``, ``right_id`` and
    ``similarity``; the second has each row's ``doc_id`` and ``set_id``. The number of edges is quadratic in
    the size of a near-duplicate cluster, so prefer the components when they are sufficient.
    """
    with temporary_folder(documents.sparkSession, "similar-pairs") as temp_dir:
        sets, nodes, families = _materialize_shingle_sets(
            Corpus.of(documents), words, percent, group_tokens, BLOCK_BYTES, temp_dir
        )
        groups = stored(
            _aggregate_groups(
                _assign_node_groups(nodes, families, in_core=F.lit(False)), percent
            ),
            temp_dir,
        )
        _, candidates = _search_candidates(groups, families, percent, temp_dir)
        schema = "left binary, right binary, similarity double"
        edges = stored(
            candidates.mapInArrow(
                lambda batches: _emit_similarity_edges(batches, percent), schema
            ),
            temp_dir,
        )
        for side in ("left", "right"):
            endpoints = (
                edges.groupBy(side)
                .count()
                .join(nodes.select(F.col("node").alias(side), "first"), side)
            )
            joined = salted_join(edges, endpoints, [side], weight="count")
            edges = joined.withColumn(side, F.col("first")).select(edges.columns)
        ids = F.least("left", "right")["doc_id"], F.greatest("left", "right")["doc_id"]
        members = _with_canonical_row(sets, nodes).select(
            "doc_id", F.col("first.doc_id").alias("set_id")
        )
        return stored(
            edges.select(*ids, "similarity").toDF("left_id", "right_id", "similarity")
        ), stored(members)


def _find_components(
    corpus: Corpus, words: int, percent: int, group_tokens: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and ``size``, with its component's canonical row as ``first``."""
    with temporary_folder(corpus.rows.sparkSession, "near-copies") as temp_dir:
        sets, nodes, families = _materialize_shingle_sets(
            corpus, words, percent, group_tokens, block_bytes, temp_dir
        )
        nodes = stored(
            _assign_node_groups(
                nodes,
                families,
                _is_similar_to_leader(F.struct("size", "tokens"), percent),
            ),
            temp_dir,
        )
        leader_edges, candidates = _search_candidates(
            stored(_aggregate_groups(nodes, percent), temp_dir),
            families,
            percent,
            temp_dir,
        )
        verified_edges = candidates.mapInArrow(
            lambda batches: _connecting_links(batches, percent),
            "left binary, right binary",
        )
        components = connected_components(
            stored(leader_edges.union(verified_edges).distinct(), temp_dir), temp_dir
        )
        return stored(
            _with_canonical_row(sets, _find_canonical_rows(nodes, components, temp_dir))
        )


def _materialize_shingle_sets(
    corpus: Corpus,
    words: int,
    percent: int,
    group_tokens: int,
    block_bytes: int,
    temp_dir: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the per-row shingle sets, the deduplicated nodes, and their families."""
    if words < 1 or not 1 <= percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    sets = DocumentBlocks.of(corpus, block_bytes).apply_with_frequencies(
        lambda block: _shingle_sets(block, words)[0],
        lambda block, frequencies: _summarize_shingle_sets(
            block, frequencies, words, percent
        ),
        _SETS,
    )
    sets = stored(sets, temp_dir).withColumn(
        "first", F.struct(id_rank().alias("rank"), "key", "doc_id")
    )
    shared_columns = [
        F.first(name).alias(name)
        for name in ("size", "family", "centrality", "reach", "tokens")
    ]
    sets_by_node = sets.filter(F.col("node").isNotNull()).groupBy("node")
    nodes = sets_by_node.agg(
        F.count("*").alias("copies"), F.min("first").alias("first"), *shared_columns
    )
    # A node with too many tokens found only in its own duplicates cannot match another, so drop its tokens.
    is_isolated = F.col("reach") <= F.col("copies")
    overrides = {"tokens": F.array(), "family": F.xxhash64("node")}
    nodes = nodes.withColumns(
        {
            name: F.when(is_isolated, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    nodes = stored(nodes.drop("reach"), temp_dir)
    return sets, nodes, stored(_aggregate_families(nodes, group_tokens), temp_dir)


def _with_canonical_row(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each row to its node's canonical row, ``first``. A row without a node is its own canonical row."""
    row_columns = ["key", "doc_id", "size"]
    has_node = F.col("node").isNotNull()
    rows_with_node = sets.filter(has_node).select(*row_columns, "node")
    canonical_rows = nodes.select("node", "copies", "first")
    joined = salted_join(
        rows_with_node, canonical_rows, ["node"], "copies", rows_per_slice=HOT_KEY_ROWS
    )
    return (
        sets.filter(~has_node)
        .select(*row_columns, "first")
        .union(joined.select(*row_columns, "first"))
    )


def _shingle_sets(block: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted distinct tokens, and the per-text offsets into it."""
    words = TokenizedTexts.of(pc.ascii_lower(block["text"].combine_chunks()))
    vocabulary_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )
    # Zero padding stops shingles from crossing text boundaries, and completes a short text's only shingle.
    padded = np.zeros(len(words.ids) + (len(block) + 1) * length, np.uint64)
    padded[np.arange(len(words.ids)) + words.owners * length] = word_hashes[words.ids]
    rolling_hashes = padded
    for shift in range(1, length):
        rolling_hashes = mix_hash64(rolling_hashes[:-1]) + padded[shift:]

    row_indices, positions = expand_counts(
        np.maximum(words.per_text - length + 1, words.per_text > 0)
    )
    tokens = rolling_hashes[
        sizes_to_offsets(words.per_text + length)[row_indices] + positions
    ]
    for row_tokens in np.split(tokens, run_starts(row_indices)):
        row_tokens.sort()
    is_distinct = is_run_start(tokens) | is_run_start(row_indices)
    return tokens[is_distinct], sizes_to_offsets(
        np.bincount(row_indices[is_distinct], minlength=len(block))
    )


def _summarize_shingle_sets(
    block: pa.Table, frequencies: HashFrequencies, words: int, percent: int
) -> pa.Table:
    """Return each document's set size and, if it can match, its node, family and shared tokens, rarest first.

    Any match must share a token whose document frequency is at most ``reach``.
    """
    tokens, offsets = _shingle_sets(block, words)
    counts = frequencies.of(tokens).astype(np.int64)
    sizes = np.diff(offsets)
    num_shared = np.diff(sizes_to_offsets(counts > 1)[offsets])
    nodes, families, centralities, frequency_bounds, shared_tokens = (
        [None] * len(block) for _ in range(5)
    )
    for row in np.flatnonzero((100 * num_shared >= percent * sizes) & (sizes > 0)):
        row_tokens = tokens[offsets[row] : offsets[row + 1]]
        row_counts = counts[offsets[row] : offsets[row + 1]]
        frequency_order = np.argsort(row_counts, kind="stable")
        # Use tokens near the median frequency: edits are much rarer, and boilerplate is much more frequent.
        median = row_counts[frequency_order[len(row_tokens) // 2]]
        typical_tokens = row_tokens[
            (2 * row_counts >= median) & (row_counts <= 2 * median)
        ]
        nodes[row] = xxhash.xxh3_128_digest(row_tokens)
        families[row] = int(typical_tokens[0] ^ typical_tokens[-1]) >> 1
        centralities[row] = np.log(row_counts).mean()
        frequency_bounds[row] = row_counts[
            frequency_order[(100 - percent) * len(row_tokens) // 100]
        ]
        shared_tokens[row] = row_tokens[frequency_order[-num_shared[row] :]].view(
            np.int64
        )
    return pa.table(
        {
            "key": block["key"],
            "doc_id": block["doc_id"],
            "size": sizes,
            "node": pa.array(nodes, pa.binary()),
            "family": pa.array(families, pa.int64()),
            "centrality": pa.array(centralities, pa.float64()),
            "reach": pa.array(frequency_bounds, pa.int64()),
            "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
        }
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether sets with these sizes and overlap meet the Jaccard threshold. Also accepts NumPy arrays."""
    return overlap * (100 + percent) >= (size + other_size) * percent


def _intersection_size(tokens: Column, other_tokens: Column) -> Column:
    return F.size(F.array_intersect(tokens, other_tokens)).cast("bigint")


def _may_meet_threshold(member: Column, max_overlap: Column, percent: int) -> Column:
    """Check whether a set could match one of size ``smallest`` or more, sharing at most ``max_overlap`` tokens."""
    return (max_overlap * 100 >= member["size"] * percent) & _meets_jaccard_threshold(
        max_overlap, member["size"], F.col("smallest"), percent
    )


def _is_similar_to_leader(member: Column, percent: int) -> Column:
    return _meets_jaccard_threshold(
        _intersection_size(member["tokens"], F.col("leader.tokens")),
        member["size"],
        F.col("leader.size"),
        percent,
    )


def _aggregate_families(nodes: DataFrame, group_tokens: int) -> DataFrame:
    num_parts = F.least(
        F.ceil(F.sum(F.col("size") + _MEMBER_TOKENS) / group_tokens), F.count("*")
    )
    return nodes.groupBy("family").agg(
        F.count("*").alias("nodes"),
        num_parts.alias("parts"),
        F.min("size").alias("smallest"),
        F.max_by(
            F.struct("node", "size", "tokens"), F.struct("centrality", "node")
        ).alias("leader"),
    )


def _assign_node_groups(
    nodes: DataFrame, families: DataFrame, in_core: Column
) -> DataFrame:
    """Assign each node a group and a ``label``: the leader for core nodes, otherwise the node itself."""
    return (
        salted_join(
            nodes, families, ["family"], "nodes", rows_per_slice=HOT_KEY_ROWS // 10
        )
        .withColumn("core", in_core)
        .withColumn(
            "label",
            F.when(F.col("core"), F.col("leader.node")).otherwise(F.col("node")),
        )
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        .drop("leader", "smallest", "centrality")
    )


def _aggregate_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """Build the token-group matrix: each group's members, token union, and unions of rarest-token prefixes.

    Prefix filtering: if two sets match, the ``short`` prefix of the smaller intersects the ``long`` prefix
    of the larger (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """

    def collect_union(tokens: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(tokens)))

    def slice_prefix(numerator: int, denominator: int) -> Column:
        min_overlap = int_divide(
            F.col("size") * numerator + (denominator - 1), denominator
        )
        return F.slice(
            "tokens",
            1,
            F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0)).cast("int"),
        )

    return nodes.groupBy(*_GROUP, "parts", "nodes").agg(
        F.collect_list(F.struct("label", "size", "tokens")).alias("members"),
        F.min("size").alias("smallest"),
        collect_union(F.col("tokens")).alias("union"),
        collect_union(slice_prefix(percent, 100)).alias("long"),
        collect_union(slice_prefix(2 * percent, 100 + percent)).alias("short"),
    )


def _generate_candidates(groups: DataFrame) -> DataFrame:
    """Pair each group with every ``target`` its members must query, by joining on prefix tokens.

    A target is an entire core or a single non-core group. In each pair, the lower-weight side queries the other.
    """
    is_core = F.col("core")
    entry = F.struct(
        F.when(is_core, F.col("nodes")).otherwise(0).alias("weight"),
        "family",
        "core",
        F.when(is_core, 0).otherwise(F.col("part")).alias("from_part"),
        F.when(is_core, F.col("parts") - 1).otherwise(F.col("part")).alias("to_part"),
    )
    entries = groups.withColumn("entry", entry)
    long_index, short_index = (
        entries.select(
            F.explode(prefix).alias("token"), F.col("entry").alias(prefix)
        ).distinct()
        for prefix in ("long", "short")
    )
    return (
        long_index.join(short_index, "token")
        .filter((F.col("long") != F.col("short")) | ~F.col("long.core"))
        .select(
            F.least("long", "short").alias("asker"),
            F.greatest("long", "short").alias("target"),
        )
        .distinct()
        .select(*_group_key_columns("asker"), "target")
    )


def _group_key_columns(entry_column: str) -> list[Column]:
    parts = F.explode(
        F.sequence(f"{entry_column}.from_part", f"{entry_column}.to_part")
    )
    return [
        F.col(f"{entry_column}.family"),
        F.col(f"{entry_column}.core"),
        parts.alias("part"),
    ]


def _search_candidates(
    groups: DataFrame, families: DataFrame, percent: int, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return label-to-leader edges, and the remaining ``queries`` with the ``members`` of each candidate group."""
    probes = (
        _generate_candidates(groups)
        .join(groups, _GROUP)
        .select("target", "target.family", "members")
    )
    probes = salted_join(
        probes, families, ["family"], "parts", rows_per_slice=_GROUPS_PER_SLICE
    )
    leader_matches = F.filter(
        "members",
        lambda member: F.col("target.core") & _is_similar_to_leader(member, percent),
    )
    probes = with_column_evaluated_once(
        probes, "settled", F.array_distinct(leader_matches["label"])
    )
    remaining_queries = F.filter(
        "members",
        lambda member: ~F.array_contains("settled", member["label"])
        & _may_meet_threshold(member, F.size(member["tokens"]).cast("bigint"), percent),
    )
    probes = stored(
        probes.select(
            "target", "leader.node", "settled", remaining_queries.alias("queries")
        ),
        temp_dir,
    )

    group_probes = (
        probes.filter(F.size("queries") > 0)
        .select(*_group_key_columns("target"), "queries")
        .join(groups.select(*_GROUP, "union", "smallest"), _GROUP)
    )
    candidate_queries = F.filter(
        "queries",
        lambda query: _may_meet_threshold(
            query, _intersection_size(F.col("union"), query["tokens"]), percent
        ),
    )
    filtered_probes = (
        with_column_evaluated_once(group_probes, "queries", candidate_queries)
        .filter(F.size("queries") > 0)
        .select(*_GROUP, "queries")
    )
    candidates = (
        stored(filtered_probes, temp_dir)
        .join(groups.select(*_GROUP, "members"), _GROUP)
        .select("queries", "members")
    )
    return (
        probes.select(F.explode("settled").alias("left"), F.col("node").alias("right")),
        candidates,
    )


def _compute_similarities(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[list[bytes], list[bytes], np.ndarray]]:
    """Yield each candidate group's query labels, member labels and similarity matrix, with 0 for non-matches."""
    for queries, members in zip(batch["queries"], batch["members"], strict=True):
        sides = queries.values, members.values
        query_sizes, member_sizes = (side.field("size").to_numpy() for side in sides)
        overlaps = _overlap_matrix(*sides)
        similarities = (
            _meets_jaccard_threshold(
                overlaps, query_sizes[:, None], member_sizes, percent
            )
            * overlaps
            / (query_sizes[:, None] + member_sizes - overlaps)
        )
        yield *(side.field("label").to_pylist() for side in sides), similarities


def _emit_similarity_edges(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_labels, member_labels, similarities in _compute_similarities(
            batch, percent
        ):
            # Deduplicate edges: a group compared with itself finds each one in both directions.
            similarity_by_pair = {
                tuple(sorted((query_labels[a], member_labels[b]))): similarities[a, b]
                for a, b in np.argwhere(similarities)
            }
            if edges := [
                {"left": a, "right": b, "similarity": value}
                for (a, b), value in similarity_by_pair.items()
                if a != b
            ]:
                yield pa.RecordBatch.from_pylist(edges)


def _connecting_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield a reduced edge set with the same connected components as the full set of matches."""
    for batch in batches:
        edges = set()
        for query_labels, member_labels, similarities in _compute_similarities(
            batch, percent
        ):
            for label, root in zip(
                query_labels + member_labels,
                _lowest_reachable_columns(similarities > 0),
                strict=True,
            ):
                if root < len(member_labels) and label != member_labels[root]:
                    edges.add((label, member_labels[root]))
        if edges:
            yield pa.RecordBatch.from_pylist(
                [{"left": left, "right": right} for left, right in edges]
            )


def _overlap_matrix(queries: pa.StructArray, members: pa.StructArray) -> np.ndarray:
    """Count the tokens shared by each query and member by multiplying their incidence matrices."""
    sets = pa.concat_arrays(
        [
            queries.field("tokens"),
            members.field("tokens").cast(queries.type["tokens"].type),
        ]
    )
    encoded_tokens = sets.flatten().dictionary_encode()
    incidence = np.zeros((len(sets), len(encoded_tokens.dictionary)))
    incidence[
        pc.list_parent_indices(sets).to_numpy(), encoded_tokens.indices.to_numpy()
    ] = 1
    return incidence[: len(queries)] @ incidence[len(queries) :].T


def _lowest_reachable_columns(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest column index reachable from each row, then each column, or the column count if none is."""
    num_columns = adjacency.shape[1]
    column_roots = np.arange(num_columns)
    while True:
        row_roots = np.where(adjacency, column_roots, num_columns).min(axis=1)
        updated_roots = np.minimum(
            column_roots,
            np.where(adjacency, row_roots[:, None], num_columns).min(axis=0),
        )
        if np.array_equal(updated_roots, column_roots):
            return np.concatenate([row_roots, column_roots])
        column_roots = updated_roots[updated_roots]


def _find_canonical_rows(
    nodes: DataFrame, components: DataFrame, temp_dir: str
) -> DataFrame:
    """Return each ``node`` and its ``copies``, with its component's canonical row as ``first``."""
    aggregations = [F.count("*").alias("weight"), F.min("first").alias("first")]
    labels = (
        nodes.groupBy("label")
        .agg(*aggregations)
        .join(components.withColumnRenamed("node", "label"), "label", "left")
    )
    labels = stored(
        labels.withColumn("component", F.coalesce("component", "label")), temp_dir
    )
    canonical_rows = (
        labels.groupBy("component")
        .agg(*aggregations)
        .withColumnRenamed("weight", "labels")
    )
    labels = salted_join(
        labels.drop("first"),
        canonical_rows,
        ["component"],
        "labels",
        "inner",
        HOT_KEY_ROWS // 10,
    )
    labels = stored(labels.select("label", "weight", "first"), temp_dir)
    nodes = nodes.select("node", "copies", "label")
    return stored(
        salted_join(nodes, labels, ["label"], "weight", "inner", HOT_KEY_ROWS // 10),
        temp_dir,
    )
