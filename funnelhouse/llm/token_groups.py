"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas 2021).

1. Deduplicate identical sets, and prune sets that cannot match any other.
2. Partition the rest into size-bounded groups of similar sets, and store each group with the union
   of its members' tokens. These unions are the rows of the matrix.
3. Use a query's overlap with the union to bound its similarity to every member of the group. This
   upper bound is only computed for groups that share one of their rarest tokens, which any two
   groups containing a similar pair must do (prefix filtering).
4. Compute exact similarities only for groups whose upper bound meets the threshold.

Individual pairs are never emitted: verifying a group yields one row per linked set.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from funnelhouse.llm.arrays import (
    find,
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
)
from funnelhouse.llm.corpus import materialize_and_free_shuffles, exclude_documents
from funnelhouse.llm.shingles import build_shingle_sets
from funnelhouse.operators.graphs import connected_components
from funnelhouse.operators.joins import broadcast_if_small, join_skewed

# Target group size in tokens or members, whichever limit is reached first.
GROUP_TOKENS, _GROUP_MEMBERS = 1 << 18, 512
_MAX_HUB_CANDIDATES = 3
_COLUMN_BATCH_SIZE = 4096
_LINK_SCHEMA = "key bigint, node bigint, root bigint, n_links bigint"

Numbers = TypeVar("Numbers", np.ndarray, Column)


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Cluster documents by linking shingle sets with Jaccard similarity of at least `min_percent`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is
    one shingle. Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected
    component) and `n_links` (the number of directly linked documents, including exact duplicates).

    Counting links requires verifying every candidate group pair, even when a cluster of near
    duplicates spans thousands of groups. With `count_links=False`, `n_links` is omitted and groups
    already known to be connected are not compared. The components are the same either way.

    Returns one row per input row, and the threshold is inclusive. Rows with null or blank text or a
    null id are never linked. Duplicate rows count as exact duplicates; rows that share an id may
    merge their components. Other columns are ignored.
    """
    sets_df = materialize_and_free_shuffles(
        build_shingle_sets(docs, shingle_words, min_percent)
    )
    sets_df = sets_df.withColumn(
        "digest", expr("if(n_shingles = 0 OR doc_id IS NULL, NULL, digest)")
    )
    distinct_sets_df = materialize_and_free_shuffles(
        sets_df.dropna(subset="digest")
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("shingles", ignorenulls=True).alias("shingles"),
        )
        .withColumn("key", monotonically_increasing_id())
    )
    members_df = materialize_and_free_shuffles(
        _build_group_members(distinct_sets_df.dropna(subset="shingles"), min_percent)
    )
    if count_links:
        members_df = members_df.withColumn("hub", lit(None).cast("bigint"))
    else:
        members_df = materialize_and_free_shuffles(
            _with_hubs(members_df, min_percent, group_tokens)
        )
    links_df = materialize_and_free_shuffles(
        _find_similarity_links(
            materialize_and_free_shuffles(
                _partition_into_groups(members_df, group_tokens)
            ),
            min_percent,
        )
    )

    edges_df = links_df.select("node", "root").union(
        members_df.select("member.node", "hub")
    )
    clusters_df = (
        distinct_sets_df.join(
            links_df.groupBy("key").agg(F.sum("n_links").alias("partners")),
            "key",
            "left",
        )
        .join(connected_components(edges_df.toDF("a", "b")), "node", "left")
        .select(
            "digest",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
        )
    )
    clustered_docs_df = join_skewed(sets_df, clusters_df, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return clustered_docs_df if count_links else clustered_docs_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from `cluster_similar_documents`.

    All columns are preserved. Rows with a null id are kept, and rows that share an id are kept or
    dropped together. Identical rows are deduplicated.
    """
    clusters_df = materialize_and_free_shuffles(
        cluster_similar_documents(docs, shingle_words, min_percent, count_links=False)
    )
    representatives_df = exclude_documents(
        docs, clusters_df.filter("component_id <> doc_id")
    )
    duplicate_ids_df = clusters_df.groupBy("doc_id").count().filter("count > 1")
    return (
        representatives_df
        if duplicate_ids_df.isEmpty()
        else representatives_df.dropDuplicates(["doc_id", "text"])
    )


def _is_similar(overlap: Numbers, a: Numbers, b: Numbers, min_percent: int) -> Numbers:
    return 100 * overlap >= min_percent * (a + b - overlap)


def _build_group_members(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Build a `member` struct with each set's shared `tokens`, plus its `rarest` token prefix.

    A match must contain `min_percent` of the set, which limits how many tokens it can miss. Under a
    global token ordering, the first token two matching sets share falls within both prefixes.
    """
    tokens_df = sets_df.select("key", explode("shingles").alias("token"))
    shared_tokens_df = tokens_df.groupBy("token").count().filter("count > 1")
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    max_missing_tokens = size("tokens") - expr(f"(size * {min_percent} + 99) DIV 100")
    return (
        join_skewed(tokens_df, shared_tokens_df, ["token"])
        .groupBy("key")
        .agg(tokens_by_frequency.alias("tokens"), F.sum("count").alias("sharers"))
        .join(sets_df.drop("shingles"), "key")
        .filter(max_missing_tokens >= 0)
        .select(
            struct("key", "node", "size", "copies", "tokens").alias("member"),
            F.slice("tokens", 1, (max_missing_tokens + 1).cast("int")).alias("rarest"),
            F.slice(sort_array("tokens"), 1, _MAX_HUB_CANDIDATES).alias("smallest"),
            (col("sharers") / col("size")).alias("centrality"),
        )
    )


def _required_group_count(group_tokens: int) -> Column:
    weight = greatest("member.size", lit(group_tokens // _GROUP_MEMBERS))
    return ceil(F.sum(weight) / group_tokens).alias("parts")


def _with_hubs(members_df: DataFrame, min_percent: int, group_tokens: int) -> DataFrame:
    """Add `hub`, the most central set of an oversized token bucket, to members that match it."""
    bucketed_df = members_df.select(
        "member", "centrality", explode("smallest").alias("token")
    )
    most_central = F.max(
        struct("centrality", "member.node", "member.size", "member.tokens")
    )
    buckets_df = bucketed_df.groupBy("token").agg(
        most_central.alias("hub"), _required_group_count(group_tokens)
    )
    overlap = size(array_intersect("member.tokens", "hub.tokens")).cast("bigint")
    hubs_df = (
        join_skewed(
            bucketed_df,
            broadcast_if_small(
                materialize_and_free_shuffles(buckets_df.filter("parts > 1"))
            ),
            ["token"],
        )
        .filter(_is_similar(overlap, col("member.size"), col("hub.size"), min_percent))
        .groupBy("member.key")
        .agg(F.max(struct("hub.centrality", "hub.node"))["node"].alias("hub"))
    )
    return members_df.withColumn("key", col("member.key")).join(hubs_df, "key", "left")


def _partition_into_groups(members_df: DataFrame, group_tokens: int) -> DataFrame:
    """Partition by hub, falling back to the smallest token, which similar sets tend to share.

    Oversized buckets are split evenly by salting. Groups sharing a `label` are known to be connected.
    """
    members_df = members_df.withColumn("family", coalesce("hub", get("smallest", 0)))
    oversized_df = materialize_and_free_shuffles(
        members_df.groupBy("family")
        .agg(_required_group_count(group_tokens))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("member.key"), coalesce("parts", lit(1)))
    group_id = array_min("members.key")
    return (
        join_skewed(members_df, broadcast_if_small(oversized_df), ["family"], "left")
        .groupBy("family", "hub", salt)
        .agg(
            collect_list("member").alias("members"),
            collect_list("rarest").alias("rarest"),
        )
        .select(
            group_id.alias("group"),
            struct("hub", when(isnull("hub"), group_id).alias("group")).alias("label"),
            "members",
            sort_array(array_distinct(flatten("members.tokens"))).alias("union"),
            array_distinct(flatten("rarest")).alias("rarest"),
            array_min("members.size").alias("min_size"),
            array_max("members.size").alias("max_size"),
        )
    )


def _neighbours(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return group pairs with different labels, a shared prefix token and compatible set sizes.

    Joining on each token's distinct labels first avoids generating pairs with the same label.
    """
    group_cols = ("label", "group", "min_size", "max_size")
    postings_df = groups.select(explode("rarest").alias("token"), *group_cols)
    token_labels_df = postings_df.select("token", "label").distinct()
    query_groups_df = postings_df.select("token", struct(*group_cols).alias("a"))
    candidate_labels_df = join_skewed(
        query_groups_df, token_labels_df, ["token"]
    ).filter("a.label < label")
    max_overlap = least("a.max_size", "max_size")
    min_union_size = greatest("a.min_size", "min_size")
    return (
        join_skewed(candidate_labels_df, postings_df, ["token", "label"])
        .filter(100 * max_overlap >= min_percent * min_union_size)
        .selectExpr("a.group AS asking", "group")
        .distinct()
    )


def _find_similarity_links(groups: DataFrame, min_percent: int) -> DataFrame:
    """Find links within each group and to outside sets that pass its upper-bound filter."""
    queries_df = groups.selectExpr("group AS asking", "members AS queries")
    candidates_df = join_skewed(
        _neighbours(groups, min_percent), queries_df, ["asking"]
    )
    unions_df = groups.select("group", "union", "min_size")
    filtered_df = join_skewed(candidates_df, unions_df, ["group"]).mapInArrow(
        partial(_filter_by_upper_bound, min_percent=min_percent),
        candidates_df.select("group", "queries").schema,
    )
    within_group_df = groups.filter("size(members) > 1 AND label.hub IS NULL").select(
        "group", "members"
    )
    cross_group_df = join_skewed(
        materialize_and_free_shuffles(filtered_df),
        groups.select("group", "members"),
        ["group"],
    )
    verify = partial(_verify_candidates, min_percent=min_percent)
    return cross_group_df.unionByName(
        within_group_df, allowMissingColumns=True
    ).mapInArrow(verify, _LINK_SCHEMA)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _filter_by_upper_bound(
    batches: Iterable[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Keep queries whose Jaccard upper bound against the group meets the threshold."""
    for row in _rows(batches):
        queries = row["queries"].flatten()
        tokens, offsets = from_list_array(queries.field("tokens"))
        overlap = row_sums(
            find(row["union"].flatten().to_numpy(), tokens) >= 0, offsets
        )
        sizes = queries.field("size").to_numpy(), np.maximum(
            overlap, row["min_size"][0].as_py()
        )
        if len(candidates := queries.filter(_is_similar(overlap, *sizes, min_percent))):
            candidate_list = to_list_array(candidates, np.array([0, len(candidates)]))
            yield pa.record_batch({"group": row["group"], "queries": candidate_list})


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each linked set's exact link count and smallest reachable node per group comparison."""
    for batch in batches:
        link_chunks = [np.empty((4, 0), np.int64)]
        for row in _rows([batch]):
            is_self_join = row["queries"].null_count == 1
            members = row["members"].flatten()
            queries = members if is_self_join else row["queries"].flatten()
            sizes = (
                queries.field("size").to_numpy()[:, None],
                members.field("size").to_numpy(),
            )
            adjacency = _is_similar(
                _compute_intersection_sizes(queries, members), *sizes, min_percent
            )
            nodes = (sets.field("node").to_numpy() for sets in (queries, members))
            query_roots, member_roots = _propagate_min_labels(adjacency, *nodes)
            if is_self_join:
                np.fill_diagonal(adjacency, False)
            else:
                link_chunks.append(
                    _build_link_rows(members, member_roots, adjacency.T, queries)
                )
            link_chunks.append(
                _build_link_rows(queries, query_roots, adjacency, members)
            )
        yield pa.record_batch(
            list(np.hstack(link_chunks)), ["key", "node", "root", "n_links"]
        )


def _build_link_rows(
    sets: pa.StructArray,
    roots: np.ndarray,
    adjacency: np.ndarray,
    other_sets: pa.StructArray,
) -> np.ndarray:
    n_links = adjacency @ other_sets.field("copies").to_numpy()
    columns = [
        sets.field("key").to_numpy(),
        sets.field("node").to_numpy(),
        roots,
        n_links,
    ]
    return np.stack(columns)[:, n_links > 0]


def _compute_intersection_sizes(
    queries: pa.StructArray, members: pa.StructArray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in column batches."""
    tokens, offsets = from_list_array(
        pa.concat_arrays([sets.field("tokens") for sets in (queries, members)])
    )
    distinct_tokens, columns = np.unique(tokens, return_inverse=True)
    rows = offsets_to_row_indices(offsets)
    overlaps = np.zeros((len(queries), len(members)), np.int64)
    for start in range(0, len(distinct_tokens), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, len(distinct_tokens) - start)
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(offsets) - 1, width), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[: len(queries)] @ incidence[len(queries) :].T).astype(
            np.int64
        )
    return overlaps


def _propagate_min_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate minimum labels through a bipartite graph until convergence."""
    while True:
        columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], columns).min(axis=0)
        )
        updated_rows = np.minimum(
            rows, np.where(adjacency, columns, rows[:, None]).min(axis=1)
        )
        if np.array_equal(updated_rows, rows):
            return rows, columns
        rows = updated_rows
