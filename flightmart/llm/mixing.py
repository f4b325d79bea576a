"""Mix sources to target weights in fixed-size blocks of words, using only built-in functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flightmart.llm.apportionment import sainte_lague_quotas, with_capped_targets
from flightmart.llm.columns import (
    WORD_PATTERN,
    stash_input_columns,
    restore_input_columns,
    word_count,
)
from flightmart.llm.shuffled_order import (
    seeded_rank,
    compute_slice_offsets,
    with_offsets,
    with_slices,
)
from flightmart.operators.joins import broadcast_if_small
from flightmart.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for a training mix.

    ``budget`` is the mix size as a multiple of the corpus word count. No word is sampled more than
    ``max_epochs`` times.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 64
    n_shards: int = 16
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or min(self.max_epochs, self.block_words, self.n_shards) < 1:
            raise ValueError(f"not a possible mix: {self}")


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. ``None`` matches a null source; unlisted sources get 0."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, ordered by source name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[source_index % len(weights)]


def mix_sources(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample word spans from documents for a training mix and assign them to shards.

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``weights_by_source``
    or ``F.pow("source_size", 0.3)``; null or negative weights are treated as 0. Targets are
    converted to whole blocks per source and shard by Sainte-Lague apportionment. Each source's
    documents are shuffled by seed and split into blocks, and its quotas are filled by reading from
    a seeded start block and wrapping around. No word is therefore repeated until the whole source
    has been read, and each source ends up within about one block of its target.

    Adds ``size`` (word count), ``source_size``, the source's ``target``, ``taken`` (words sampled,
    including repeats) and ``pieces`` (the ``shard``, ``first_word`` and ``n_words`` of each sampled
    span). ``copies`` is ``taken`` rounded to whole documents; at most two documents per source need
    rounding.

    Documents with a null source are grouped as one source. Nothing is sampled from null texts or
    texts without words, and long texts span multiple blocks. IDs may be null, and duplicate rows
    count as separate documents. Apportionment ties are broken by source name, so the result is
    deterministic for a given input and seed. Empty input gives empty output. Output columns
    overwrite input columns of the same name.
    """
    source_key = coalesce(concat(lit("named "), "source"), lit("unnamed"))
    rank = seeded_rank(config.seed)
    sliced_docs = with_slices(
        stash_input_columns(docs, source_key=source_key, size=word_count(), rank=rank)
    )
    slices = materialize(compute_slice_offsets(sliced_docs, "source_key", col("size")))
    plan = materialize(_build_mix_plan(slices, weight, config))

    docs_with_offsets = with_offsets(
        sliced_docs, broadcast_if_small(slices), "source_key", col("size")
    )
    sampled = docs_with_offsets.join(broadcast_if_small(plan), "source_key").withColumn(
        "pieces", _pieces(config)
    )
    n_sampled_words = aggregate(
        "pieces.n_words", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    copies = coalesce(F.round(try_divide("taken", "size")).cast("int"), lit(0))
    output_columns = [
        "size",
        "source_size",
        "target",
        "taken",
        "pieces",
        copies.alias("copies"),
    ]
    return restore_input_columns(
        docs, sampled.withColumn("taken", n_sampled_words), output_columns
    )


def extract_mixed_texts(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per sampled span.

    Each row has ``doc_id``, ``source``, ``shard``, ``first_word``, ``n_words`` and ``text``. A span
    covering a whole document keeps the text unchanged; a partial span contains its words with their
    trailing whitespace. Documents that were not sampled produce no rows.
    """
    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
    )
    start = (col("first_word") + 1).cast("int")
    length = col("n_words").cast("int")
    span_text = array_join(F.slice(words_with_whitespace, start, length), "")
    text = when(col("n_words") == col("size"), col("text")).otherwise(span_text)
    spans = mixed.select("doc_id", "source", inline("pieces"), "text", "size")
    return spans.withColumn("text", text).drop("size")


def _build_mix_plan(slices: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Return each source's target, start offset and per-shard word ranges (``stretches``)."""
    size = col("source_size")
    sources = slices.groupBy("source_key").agg(
        F.sum("slice_total").alias("source_size")
    )
    source_name = when(
        col("source_key") != "unnamed", regexp_replace("source_key", "^named ", "")
    )
    clamped_weight = greatest(weight.cast("double"), lit(0.0))
    weighted_sources = sources.withColumn("source", source_name).withColumn(
        "weight", clamped_weight
    )
    budget = config.budget * F.sum(size).over(Window.partitionBy())
    targets = with_capped_targets(weighted_sources, budget, config.max_epochs * size)

    start = col("blocks_before") * config.block_words
    end = start + col("quota") * config.block_words
    shard_range = struct("shard", start.alias("start"), end.alias("end"))
    shard_ranges = (
        sainte_lague_quotas(targets, config.block_words, config.n_shards)
        .filter(col("quota") > 0)
        .groupBy("source_key")
        .agg(sort_array(collect_list(shard_range)).alias("stretches"))
    )
    n_blocks = greatest(floor(size / config.block_words), lit(1))
    first_block = pmod(xxhash64(lit(config.seed), "source_key"), n_blocks)
    return targets.join(shard_ranges, "source_key", "left").select(
        "source_key",
        "source_size",
        "target",
        (first_block * config.block_words).alias("ring_start"),
        coalesce("stretches", array()).alias("stretches"),
    )


def _pieces(config: MixConfig) -> Column:
    """Return the spans where a document overlaps its source's shard ranges, across all epochs."""
    max_words = config.max_epochs * col("source_size")

    def get_epoch_spans(epoch: Column) -> Column:
        doc_start = epoch * col("source_size") + col("offset") - col("ring_start")

        def intersect_range(shard_range: Column) -> Column:
            start = greatest(doc_start, shard_range["start"])
            end = least(doc_start + col("size"), shard_range["end"], max_words)
            span = struct(
                shard_range["shard"].alias("shard"),
                (start - doc_start).alias("first_word"),
                (end - start).alias("n_words"),
            )
            return when(start < end, span)

        return array_compact(transform("stretches", intersect_range))

    return flatten(transform(sequence(lit(0), lit(config.max_epochs)), get_epoch_spans))
