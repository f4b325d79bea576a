"""Near-duplicate detection based on the Jaccard similarity of word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from math import ceil, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from flightmart.llm.batches import use_small_batches
from flightmart.llm.columns import (
    prepare_for_skewed_join,
    disable_broadcast,
    stash_input_columns,
    text_or_empty,
    text_fingerprint,
    restore_input_columns,
)
from flightmart.llm.components import contract_to_stars, merge_stars
from flightmart.llm.minhash import CirculantMinHash, iter_shingle_sets
from flightmart.llm.repeated_rows import deduplicate_texts
from flightmart.operators.ranking import get_top_n_per_group
from flightmart.sources.scratch import Workspace, materialize, workspace

_TEXT_KEY = ["doc_id", "version"]
_ROW_KEY = ["unnamed", "id", "version"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH settings, including the false negative rate at the threshold."""

    percent: int = 75
    shingle_words: int = 5
    band_width: int = 5
    miss_probability: float = 1e-5
    seed: int = 0

    @property
    def n_bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_width
        return (
            ceil(log(self.miss_probability) / log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and ``overlap`` meet the Jaccard threshold."""
        return (100 + self.percent) * overlap.cast("bigint") >= self.percent * (
            size + other_size
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingles and flag one per cluster.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and
    ``kept``, which is true for that document.

    Identical shingle sets are merged first. The rest are bucketed by LSH bands of their circulant
    MinHash signatures, and every match is verified on the full sets. Buckets are never truncated
    or expanded into all pairs. A document is compared with its most frequent bucket centre, then
    with its other bucket centres that are not yet in its component. This resolves clusters of any
    size, even if they resemble each other. Buckets that still span components go through an exact
    prefix filter.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. The threshold is inclusive. Rows that share an id are treated as one document with
    the matches of all its texts. A row with a null id is kept and has a null ``component_id``.
    Empty input gives empty output, and result columns overwrite input columns of the same name.
    """
    result_cols = ["n_shingles", "component_id", "kept"]
    return restore_input_columns(
        docs, _with_duplicate_groups(docs, similarity), result_cols
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, deduplicated by id and text."""
    kept_docs = _with_duplicate_groups(docs, similarity).filter("kept")
    row_hash = xxhash64(struct(*stash_input_columns(docs).columns).cast("string"))
    return restore_input_columns(
        docs, get_top_n_per_group(kept_docs, _ROW_KEY, [row_hash], 1), []
    )


def _with_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        "doc_id", text_fingerprint().alias("version"), text_or_empty().alias("text")
    )
    key_cols = {"unnamed": isnull("doc_id"), "id": coalesce("doc_id", lit(0))}
    with workspace(docs.sparkSession) as work:
        texts = deduplicate_texts(texts, work)
        sketches = work.store(_compute_sketches(texts, similarity))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        stars = _link_near_duplicates(texts, valid_sketches, similarity, work)
        result_exprs = (
            "n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )
        grouped = (
            _with_component(sketches, stars)
            .withColumns(key_cols)
            .selectExpr(*_ROW_KEY, *result_exprs)
        )
        grouped = materialize(grouped.distinct())
    return stash_input_columns(docs, **key_cols, version=text_fingerprint()).join(
        disable_broadcast(grouped), _ROW_KEY
    )


def _link_near_duplicates(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return an edge from each non-root document to its component's root (smallest ``doc_id``)."""
    min_ids = prepare_for_skewed_join(
        sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    with_min_id = work.store(
        sketches.join(min_ids, "fingerprint").select("doc_id", "first", "buckets")
    )
    exact_pairs = _to_canonical_pairs(with_min_id, "first")
    members = work.store(_bucket_members(with_min_id.filter("doc_id = first")))
    candidate_ids = disable_broadcast(members.select("doc_id").distinct())
    sets = work.store(
        _compute_shingle_sets(texts.join(candidate_ids, "doc_id", "semi"), similarity)
    )

    def merge_verified_pairs(stars: DataFrame, pairs: DataFrame) -> DataFrame:
        component_edges = _confirmed(pairs, sets, similarity).select("groups.*")
        return merge_stars(stars, work.store(component_edges), work)

    centre_pairs = work.store(_pairs_with_centre(members))
    verified_top_pairs = _confirmed(
        centre_pairs.filter("likeliest").drop("likeliest"), sets, similarity
    )
    stars = contract_to_stars(work.store(exact_pairs.union(verified_top_pairs)), work)
    stars = merge_verified_pairs(
        stars, _filter_unmerged_pairs(centre_pairs.filter("NOT likeliest"), stars)
    )

    unresolved_sets = work.store(
        sets.join(disable_broadcast(_find_unresolved_docs(members, stars)), "doc_id")
    )
    prefixes = work.store(_build_prefix_index(unresolved_sets, similarity))
    return merge_verified_pairs(
        stars, _find_cross_group_candidates(prefixes, similarity)
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("n_shingles bigint, fingerprint binary, buckets array<bigint>")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        minhash = CirculantMinHash(
            similarity.n_bands, similarity.band_width, similarity.seed
        )
        for batch in batches:
            rows = [
                (
                    len(shingles),
                    blake2b(shingles, digest_size=16).digest(),
                    minhash.buckets(shingles),
                )
                for shingles in iter_shingle_sets(batch, similarity.shingle_words)
            ]
            field_names = ["n_shingles", "fingerprint", "buckets"]
            yield pa.StructArray.from_arrays(
                [pa.array(column) for column in zip(*rows)], field_names
            )

    return texts.select(*_TEXT_KEY, sketch_udf("text").alias("sketch")).select(
        *_TEXT_KEY, "sketch.*"
    )


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("array<bigint>")
    def shingles_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(iter_shingle_sets(batch, similarity.shingle_words)),
            pa.list_(pa.int64()),
        )

    return texts.select(
        *_TEXT_KEY, shingles_udf.asNondeterministic()("text").alias("shingles")
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket that contains more than one document."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("n_members"))
    return entries.join(
        prepare_for_skewed_join(bucket_sizes.filter("n_members > 1")), "bucket"
    )


def _pairs_with_centre(members: DataFrame) -> DataFrame:
    """Pair each document with the centre (the member with the most collisions) of its buckets.

    This yields at most one pair per document and band. ``likeliest`` flags the centre that the
    document collides with in the most bands, since shared bands estimate similarity.
    """
    doc_window = Window.partitionBy("doc_id")
    collisions = F.sum(col("n_members") - 1).over(doc_window)
    ranked = members.withColumn("rank", struct(-collisions, "doc_id"))
    centres = prepare_for_skewed_join(
        ranked.groupBy("bucket").agg(F.min("rank").alias("centre"))
    )
    with_centre = members.join(centres, "bucket").filter("doc_id != centre.doc_id")
    is_top_candidate = (
        row_number().over(doc_window.orderBy(desc("count"), "centre")) == 1
    )
    candidates = (
        with_centre.groupBy("doc_id", "centre")
        .count()
        .withColumn("likeliest", is_top_candidate)
    )
    return _to_canonical_pairs(candidates, "centre.doc_id", "likeliest")


def _filter_unmerged_pairs(pairs: DataFrame, stars: DataFrame) -> DataFrame:
    """Keep the pairs still in different components, adding the component ids as ``groups``."""
    for side, component_col in (("high", "other_component"), ("low", "component")):
        labelled = _with_component(pairs.withColumn("doc_id", col(side)), stars)
        pairs = labelled.withColumnRenamed("component", component_col)
    return pairs.filter("component != other_component").select(
        "high", "low", _group_pair()
    )


def _find_unresolved_docs(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the documents in buckets that span components and may contain uncompared pairs."""
    labelled = _with_component(members.filter("n_members > 2"), stars)
    mixed_buckets = prepare_for_skewed_join(
        labelled.groupBy("bucket").agg(_has_multiple_groups()).filter("spans_groups")
    )
    return (
        labelled.join(mixed_buckets, "bucket", "semi")
        .select("doc_id", "component")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one shared with a match in another component.

    ``reach`` counts the document's shingles that also occur in other components and are at least
    as frequent. It is an upper bound on the overlap, so a passage quoted by many unrelated
    documents produces no index rows.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    entries = sets.select(
        *_TEXT_KEY, "component", size, explode("shingles").alias("shingle")
    )
    shingle_counts = entries.groupBy("shingle").agg(
        count("*").alias("frequency"), _has_multiple_groups()
    )
    frequency_window = Window.partitionBy(*_TEXT_KEY).orderBy(
        desc("frequency"), "shingle"
    )
    max_overlap = row_number().over(frequency_window).cast("bigint").alias("reach")
    shared_shingles = entries.join(
        prepare_for_skewed_join(shingle_counts.filter("spans_groups")), "shingle"
    )
    ranked = shared_shingles.select(
        "shingle", "doc_id", "component", "size", max_overlap
    )
    return ranked.filter(similarity.holds(col("reach"), col("size"), col("reach")))


def _find_cross_group_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs that may meet the threshold, pruning whole components first."""
    smaller_side = prefixes.filter(
        similarity.holds(col("reach"), col("size"), col("size"))
    )
    smaller_side = smaller_side.toDF(
        "shingle", "other", "other_component", "other_size", "other_reach"
    )
    component_bounds = smaller_side.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    may_match = (col("other_size") <= col("size")) & similarity.holds(
        least("reach", "other_reach"), col("size"), col("other_size")
    )
    component_candidates = prefixes.join(
        disable_broadcast(component_bounds), "shingle"
    ).filter(may_match)
    component_candidates = component_candidates.filter(
        "component != other_component"
    ).drop("other_size", "other_reach")
    doc_candidates = component_candidates.join(
        disable_broadcast(smaller_side), ["shingle", "other_component"]
    )
    return _to_canonical_pairs(
        doc_candidates.filter(may_match), "other", _group_pair()
    ).distinct()


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    input_cols = pairs.columns
    for side in ("high", "low"):
        side_sets = sets.select("doc_id", "shingles").toDF(side, f"{side}_set")
        pairs = pairs.join(disable_broadcast(side_sets), side)
    overlap = F.size(array_intersect("high_set", "low_set"))
    sizes = [F.size(name).cast("bigint") for name in ("high_set", "low_set")]
    return pairs.filter(similarity.holds(overlap, *sizes)).select(*input_cols)


def _to_canonical_pairs(
    df: DataFrame, other_id_col: str, *extra_cols: Column | str
) -> DataFrame:
    return df.select(*_ends("doc_id", other_id_col), *extra_cols).filter("high > low")


def _group_pair() -> Column:
    return struct(*_ends("component", "other_component")).alias("groups")


def _ends(one: str, other: str) -> tuple[Column, Column]:
    return greatest(one, other).alias("high"), least(one, other).alias("low")


def _with_component(df: DataFrame, stars: DataFrame) -> DataFrame:
    joined = df.join(
        disable_broadcast(stars.toDF("doc_id", "component")), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _has_multiple_groups() -> Column:
    return (F.min("component") != F.max("component")).alias("spans_groups")
