"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

A bucket may hold a third of all documents, so we avoid all-pairs comparison without capping
bucket sizes:

1. Identical texts are collapsed into one node, and each node is assigned one bucket per band.
2. Each bucket member is compared with the bucket's leader, its most central member. Copies of a
   text usually have the same leader in every band, so this takes only a few comparisons per node.
3. Two members may match each other even if neither matches the leader. Nodes in buckets that still
   span multiple components therefore go through prefix filtering (Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", 2008), which misses no edge between components.

Every edge is verified against the full shingle sets rather than their hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.llm.corpus import document_key, fetch_documents, text_or_empty
from fraudloom.llm.exact_dedup import sha256
from fraudloom.llm.minhash import CirculantMinHash, hash_items, extract_shingles
from fraudloom.llm.tasks import map_rows
from fraudloom.operators.graph import connected_components, with_root
from fraudloom.operators.joins import lookup
from fraudloom.storage.scratch import materialize, only_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. With the default bands, the LSH false negative rate for a pair at exactly 80%
    is about five in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 1


@only_result
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept and doc_key per row of `docs` (doc_id, text).

    component_id is the lowest doc_id in the connected component, and that row is marked `kept`.
    Null texts and texts with no words have no shingles and match nothing. Null IDs sort last, and
    only one row is kept if several share the lowest ID. Sharing an ID does not make rows match.
    Texts are shingled in full, other columns are ignored, and empty input returns no rows.
    """
    rows = materialize(
        _sketch_documents(docs, similarity).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    nodes = (
        rows.filter("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"))
    )
    nodes = materialize(nodes)
    members = materialize(_find_shared_buckets(rows, nodes))
    texts = materialize(
        _fetch_node_texts(docs, nodes.join(members.select("node").distinct(), "node"))
    )

    edges = materialize(_confirm(_pairs_with_leaders(members), texts, similarity))
    roots = _find_components(edges)
    pairs = _find_cross_group_pairs(
        texts.join(_find_unresolved_nodes(members, roots), "node"), similarity
    )
    edges = materialize(_confirm(pairs, texts, similarity))
    roots = _find_components(
        edges.unionByName(roots.withColumnRenamed("root", "other"))
    )

    rows = lookup(rows, nodes, ["digest"]).withColumn("node", F.coalesce("node", "row"))
    rank = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "doc_key", "row")
    rows = materialize(
        with_root(rows, roots).select("root", "n_shingles", rank.alias("rank"))
    )
    representatives = rows.groupBy("root").agg(F.min("rank").alias("best"))
    return lookup(rows, representatives, ["root"]).select(
        "rank.doc_id",
        "n_shingles",
        F.col("best.doc_id").alias("component_id"),
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        "rank.doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that `near_duplicate_groups` marks as `kept`."""
    return fetch_documents(docs, near_duplicate_groups(docs, similarity).filter("kept"))


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        minhash = CirculantMinHash(
            similarity.bands * similarity.band_rows, similarity.seed
        )
        for *keys, text in rows:
            shingles = extract_shingles(text, similarity.shingle_words)
            buckets = minhash.buckets(shingles, similarity.bands) if shingles else None
            yield *keys, len(shingles), buckets

    text = text_or_empty().cast("binary")
    return map_rows(
        docs.select(
            "doc_id", document_key(), sha256(text).alias("digest"), text.alias("text")
        ),
        sketch_rows,
        "doc_id long, doc_key string, digest binary, n_shingles long, buckets array<long>",
    )


def _find_shared_buckets(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `count` for buckets with more than one node."""
    node_buckets = rows.select(F.col("row").alias("node"), "buckets").join(
        nodes, "node", "semi"
    )
    members = node_buckets.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return lookup(members, shared_buckets, ["bucket"], "inner")


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary")
    texts = docs.select(sha256(text).alias("digest"), text.alias("text"))
    return texts.dropDuplicates(["digest"]).join(nodes, "digest").select("node", "text")


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's leader, the member with the largest total bucket size."""
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    leaders = members.join(centrality, "node").groupBy("bucket")
    leaders = leaders.agg(F.max(F.struct("company", "node"))["node"].alias("other"))
    pairs = lookup(members, leaders, ["bucket"], "inner").filter("node != other")
    return pairs.select("node", "other").distinct()


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        cached_other, other_shingles = None, set()
        for node, other, text, other_text in rows:
            if other != cached_other:
                cached_other = other
                other_shingles = extract_shingles(other_text, similarity.shingle_words)
            shingles = extract_shingles(text, similarity.shingle_words)
            overlap = len(shingles & other_shingles)
            if 100 * overlap >= similarity.percent * (
                len(shingles) + len(other_shingles) - overlap
            ):
                yield node, other

    pairs = lookup(pairs, texts, ["node"], "inner")
    pairs = lookup(pairs, texts.toDF("other", "other_text"), ["other"], "inner")
    return map_rows(pairs, verify_pairs, "node long, other long")


def _find_components(edges: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("node", "other")).alias("node")
    return connected_components(edges.select(endpoints, F.col("other").alias("token")))


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node` and `root` for buckets with multiple components and uncompared pairs."""
    members = with_root(members.filter("count > 2"), roots)
    buckets = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    members = lookup(members, buckets.filter("divided"), ["bucket"], "semi")
    return members.select("node", "root").distinct()


@only_result
def _find_cross_group_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate (`node`, `other`) pairs across components, with no false negatives.

    For each shingle, the component with the most nodes containing it is excluded from one side of
    the self-join, so those nodes are never paired with each other.
    """
    prefixes = _select_prefix_shingles(texts, similarity)
    component_stats = prefixes.groupBy("shingle", "root").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.max(F.struct("holders", "root"))["root"].alias("main_root"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    size_filter = F.expr("reach >= least_size AND size <= most_reach")
    prefixes = lookup(
        prefixes,
        shingle_stats.filter("groups > 1"),
        ["shingle"],
        "inner",
        where=size_filter,
    )
    prefixes = materialize(prefixes.drop("groups", "least_size", "most_reach"))
    minority_prefixes = prefixes.filter("root != main_root").select(
        "shingle", F.struct("node", "root", "size", "reach").alias("other")
    )
    is_candidate = F.expr(
        "(root = main_root OR root < other.root) AND size <= other.reach AND other.size <= reach"
    )
    pairs = lookup(
        prefixes, minority_prefixes, ["shingle"], "inner", where=is_candidate
    )
    return pairs.select(
        F.greatest("node", "other.node").alias("node"),
        F.least("node", "other.node").alias("other"),
    ).distinct()


@only_result
def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix: shingles that could be the rarest one shared with a similar node.

    If a shingle is the rarest shared one, the overlap is limited to it and the more frequent
    shingles. This gives an upper bound, `reach`, on the `size` of the other set.
    """

    def hash_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, root, text in rows:
            shingles = extract_shingles(text, similarity.shingle_words)
            yield node, root, len(shingles), hash_items(shingles)

    schema = "node long, root long, size long, shingles array<long>"
    shingle_sets = materialize(
        map_rows(texts.select("node", "root", "text"), hash_shingles, schema)
    )
    node_shingles = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        node_shingles.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    percent = similarity.percent
    return (
        lookup(node_shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("overlap", F.row_number().over(frequency_window).cast("long"))
        .join(shingle_sets.drop("shingles"), "node")
        .withColumn("reach", F.expr(f"overlap * {100 + percent} div {percent} - size"))
        .filter(f"100 * reach >= {percent} * size")
        .select("shingle", "node", "root", "size", "reach")
    )
