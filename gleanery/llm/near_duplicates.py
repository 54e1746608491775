"""Near-duplicate detection using BagMinHash LSH banding and exact multiset overlap.

1. Deduplicate by id and compute a signature of each text's bag of word shingles. Texts with identical bags are
   collapsed to one representative.
2. Bucket documents by signature band, and link each document to the lowest id in its bucket.
3. Apply prefix filtering to oversized buckets, which mostly hold unrelated texts with shared boilerplate. Their members
   are linked by their rarest shingles instead, since two similar bags are guaranteed to share at least one of them.
4. Form candidate groups from the links. Only the candidates' bags are materialized and verified exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, row_number

from gleanery.llm.bag_overlap import BLOCK_WEIGHT, find_verified_links
from gleanery.llm.bagminhash import compute_bag_items, compute_band_keys
from gleanery.llm.corpus import (
    prepare_for_python_workers,
    deduplicate_by_id,
    select_texts,
    exclude_documents,
)
from gleanery.operators.graph.components import find_connected_components
from gleanery.operators.joins import join_dimension, semi_join_ids, anti_join_ids
from gleanery.scratch import materialize, releasing_shuffles

_LINK_COLUMNS = ("doc_id", "root")
_ROUNDING_TOLERANCE = 0.001


def find_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    num_hashes: int = 160,
    max_miss_rate: float = 1e-5,
    crowded_bucket: int = 16,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest id in the class), ``class_size`` and ``is_duplicate`` per document.

    Two documents are linked if their bags of lowercased word shingles have a weighted Jaccard similarity of at least
    ``threshold``, and each class is a connected component of these links. There are no false positives. The signature
    of ``num_hashes`` components is split into bands so that a link is missed with probability at most
    ``max_miss_rate``. ``crowded_bucket`` and ``block_weight`` only tune how the work is divided.

    With the default shingle size, changing one word changes five shingles. The default threshold therefore matches
    copies that differ in up to about 2% of their words, and a threshold of 0.5 allows up to about 6%.

    A text with fewer than ``shingle_words`` words is a single shingle, so null, empty and blank texts form one class.
    All rows with the same id count as one document, represented by the text that sorts first. The threshold is
    inclusive. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    num_bands, rows_per_band = choose_lsh_bands(threshold, num_hashes, max_miss_rate)
    texts = prepare_for_python_workers(deduplicate_by_id(select_texts(docs)))
    with releasing_shuffles(docs.sparkSession):
        signatures = materialize(
            compute_band_keys(texts, shingle_words, num_bands, rows_per_band)
        )
        exact_duplicates = materialize(
            _link_by_key(signatures.select("doc_id", "bag"), "bag")
            .where("doc_id <> root")
            .select(*_LINK_COLUMNS)
        )
        buckets = anti_join_ids(signatures, exact_duplicates, "doc_id").select(
            "doc_id", explode("bands").alias("bucket")
        )
        collisions = materialize(
            _link_by_key(buckets, "bucket")
            .groupBy(
                *_LINK_COLUMNS, (col("sharers") > crowded_bucket).alias("is_crowded")
            )
            .agg(F.sum("sharers").alias("sharers"))
        )
        bags = materialize(
            compute_bag_items(semi_join_ids(texts, collisions, "doc_id"), shingle_words)
        )
        crowded_bucket_bags = semi_join_ids(
            bags, collisions.where("is_crowded"), "doc_id"
        )
        candidate_links = (
            collisions.where("NOT is_crowded")
            .select(*_LINK_COLUMNS)
            .union(_link_by_rare_items(crowded_bucket_bags, threshold))
        )
        centrality = collisions.groupBy("doc_id").agg(
            F.sum("sharers").alias("centrality")
        )
        candidates = _label_components(
            materialize(candidate_links.where("doc_id <> root").distinct())
        ).join(centrality, "doc_id")
        verified_components = _label_components(
            find_verified_links(candidates, bags, threshold, block_weight).union(
                exact_duplicates
            )
        )

    classes = _link_by_key(verified_components, "group").select(
        "doc_id", "root", "sharers"
    )
    class_id = coalesce("root", "doc_id")
    return (
        signatures.select("doc_id")
        .join(classes, "doc_id", "left")
        .select(
            "doc_id",
            class_id.alias("class_id"),
            coalesce("sharers", lit(1)).alias("class_size"),
            (class_id != col("doc_id")).alias("is_duplicate"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per class from :func:`find_duplicate_classes`: the first when ordered by id and then by text."""
    duplicates = (
        find_duplicate_classes(docs, threshold, shingle_words)
        .where("is_duplicate")
        .select("doc_id")
    )
    return exclude_documents(deduplicate_by_id(docs), materialize(duplicates))


def choose_lsh_bands(
    threshold: float, num_hashes: int, max_miss_rate: float
) -> tuple[int, int]:
    """Return ``(num_bands, rows_per_band)`` for the longest bands (fewest candidates) that meet ``max_miss_rate``."""
    for rows_per_band in range(num_hashes, 0, -1) if 0 < threshold <= 1 else ():
        if (1 - threshold**rows_per_band) ** (
            num_hashes // rows_per_band
        ) <= max_miss_rate:
            return num_hashes // rows_per_band, rows_per_band
    raise ValueError(
        f"{num_hashes} components cannot find the links of similarity {threshold}"
    )


def _link_by_key(df: DataFrame, key: str, *totals: Column) -> DataFrame:
    """Return rows with a non-unique ``key``, adding its row count (``sharers``), lowest id (``root``) and ``totals``."""
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("root"), count("*").alias("sharers"), *totals
    )
    return join_dimension(df, key_stats.where("sharers > 1"), key, "inner")


def _link_by_rare_items(bags: DataFrame, threshold: float) -> DataFrame:
    """Return candidate links connecting every pair of bags whose similarity could reach ``threshold``.

    Each bag's items are ranked from most to least frequent. The overlap of two bags is bounded by the rank of their
    rarest shared item in either bag. That rank must be at least ``threshold`` times the bag's weight (prefix filter),
    and it also bounds the other bag's weight (positional filter). A bag is linked through an item only if it passes
    the prefix filter and some bag containing the item could pass the positional filter.
    """
    items = bags.select("doc_id", "weight", explode("items").alias("item"))
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("sharers"), "item")
    )
    ranked_items = _link_by_key(items, "item").withColumn(
        "overlap", rank + _ROUNDING_TOLERANCE
    )
    weight = col("weight")
    weight_limit = (col("overlap") * (1 + 1 / threshold) - weight).alias("limit")
    rare_items = materialize(
        ranked_items.where(col("overlap") >= weight * threshold).select(
            "doc_id", "item", weight, weight_limit
        )
    )
    shared_items = _link_by_key(
        rare_items,
        "item",
        F.min("weight").alias("lightest"),
        F.max("limit").alias("widest_limit"),
    )
    return shared_items.where("lightest <= limit AND weight <= widest_limit").select(
        *_LINK_COLUMNS
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and connected component (``group``) of each vertex in the materialized ``links``."""
    edges = links.selectExpr("root AS place", "root AS src", "doc_id AS dst")
    return find_connected_components(edges, at_most=links.count()).toDF(
        "doc_id", "group"
    )
