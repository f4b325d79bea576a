"""Train a class-factored log-bilinear language model on a corpus and score documents with it.

A word's probability is the network's probability of its symbol given the two preceding symbols,
times the word's add-one smoothed probability within that symbol. Each class reserves one count for
unseen words, so probabilities sum to one for any vocabulary size. The vocabulary stays in a
DataFrame: only frequent words are broadcast, and the rest are looked up with a join in which no
known word is a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from flightmart.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    row_sums,
    iter_text_blocks,
)
from flightmart.llm.batches import use_small_batches
from flightmart.llm.columns import (
    stash_input_columns,
    text_or_empty,
    text_fingerprint,
    restore_input_columns,
)
from flightmart.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from flightmart.llm.vocabulary import Lexicon, collect_lexicon, count_words
from flightmart.sources.scratch import materialize, materialize_and_measure, workspace

_TEXT_KEY = ["id", "version"]
# Each lookup rehashes the lexicon, so a block should hold many more words than the lexicon does.
_LOOKUP_BYTES = 3 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. Training makes exactly one pass over the tokens."""

    own_symbol_words: int = 1024
    n_classes: int = 511
    dim: int = 24
    n_noise: int = 16
    learning_rate: float = 0.1
    n_averagings: int = 4
    max_broadcast_words: int = 2**21
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has one row per word; the end-of-text token counts as a word."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    lexicon: Lexicon
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the ASCII-lowercased words in the corpus and train the network on all tokens.

    Documents are hash-bucketed into ``n_averagings`` rounds. In each round, every task trains a
    replica of the network on its partition with noise-contrastive estimation, and Spark averages
    the replicas' parameters.

    Null or empty text contributes only an end-of-text token. Duplicate rows are all counted, and
    other columns are ignored. Frequency ties are broken lexicographically. On empty input, the
    symbol distribution is roughly uniform.
    """
    use_small_batches(docs.sparkSession)
    assigned_round = pmod(xxhash64("doc_id"), lit(config.n_averagings))
    texts = docs.select(text_or_empty().alias("text"), assigned_round.alias("lot"))
    with workspace(docs.sparkSession):
        word_counts = count_words(texts.select("text"), config.n_classes)
        counts, totals = materialize_and_measure(
            word_counts, tokens=F.sum("count"), words=count("*")
        )
        lexicon = collect_lexicon(
            counts,
            config.own_symbol_words,
            config.n_classes,
            config.max_broadcast_words,
        )
        lexicon_bc = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
        network = LogBilinear.untrained(lexicon.frequencies(), config.dim, config.seed)
        for round_index in range(config.n_averagings):
            round_texts = texts.filter(col("lot") == round_index).select("text")
            network = _train_and_average(
                round_texts, network.parameters, lexicon_bc, config, round_index
            )
        lexicon_bc.destroy()
    return LanguageModel(
        counts, totals["tokens"] or 0, totals["words"], lexicon, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's log10 probability under the model as ``score``, and its ``perplexity``.

    Also adds ``n_tokens`` (words plus one end-of-text token), ``n_known`` (tokens seen in training)
    and ``base_score``, the log10 probability under an add-one smoothed unigram baseline.

    Null or empty text is scored as a single end-of-text token, and long texts are not truncated.
    IDs may be null, and duplicate rows get the same scores. Empty input gives empty output. Output
    columns overwrite input columns of the same name.
    """
    use_small_batches(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (
            tuple(model.lexicon),
            model.network.parameters,
            model.network.log_normalisers(),
        )
    )
    keyed_docs = stash_input_columns(
        docs,
        id=coalesce("doc_id", lit(0)),
        version=text_fingerprint(),
        words=text_or_empty(),
    )
    with workspace(docs.sparkSession):
        rare_totals = materialize(_rare_word_totals(keyed_docs, model.counts, model_bc))
    scored = keyed_docs.withColumn(
        "own", _score_without_rare_counts(model_bc, col("words"))
    )
    rare_log_counts = coalesce("rare_logs", lit(0.0))
    score = col("own.score") + rare_log_counts
    base_log_denominator = col("own.n_tokens") * log10(
        model.n_tokens + model.n_words + 1
    )
    output_columns = [
        "own.n_tokens",
        (col("own.n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (col("own.logs") + rare_log_counts - base_log_denominator).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("own.n_tokens")).alias("perplexity"),
    ]
    return restore_input_columns(
        docs, scored.join(rare_totals, _TEXT_KEY, "left"), output_columns
    )


def _train_and_average(
    texts: DataFrame,
    initial_params: np.ndarray,
    lexicon_bc: Broadcast,
    config: TrainingConfig,
    round_index: int,
) -> LogBilinear:
    n_rows, n_columns = initial_params.shape

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*lexicon_bc.value)
        network = LogBilinear(initial_params).copy()
        n_examples = 0
        seed = [config.seed, round_index, TaskContext.get().partitionId()]
        trainer = NoiseContrastiveTrainer(
            network, lexicon.frequencies(), config.n_noise, config.learning_rate, seed
        )
        for batch in batches:
            for block in iter_text_blocks(batch["text"], _LOOKUP_BYTES):
                tokens = lexicon.tokens(batch["text"][block])
                trainer.learn(tokens.contexts, tokens.targets)
                n_examples += len(tokens.targets)
        if n_examples:
            values = to_list_array(
                network.parameters.ravel(), n_columns * np.arange(n_rows + 1)
            )
            weights = np.full(n_rows, float(n_examples))
            yield pa.record_batch(
                {"row": np.arange(n_rows), "seen": weights, "values": values}
            )

    replicas = texts.mapInArrow(
        train_partition, "row bigint, seen double, values array<float>"
    )
    weighted_sums = [
        F.sum(col("seen") * col("values")[column]) for column in range(n_columns)
    ]
    averaged_params = initial_params.copy()
    for row, total_weight, values in (
        replicas.groupBy("row").agg(F.sum("seen"), array(*weighted_sums)).collect()
    ):
        averaged_params[row] = np.array(values) / total_weight
    return LogBilinear(averaged_params)


def _score_without_rare_counts(model_bc: Broadcast, text: Column) -> Column:
    """Score a text, treating rare words as unseen. ``logs`` is the sum of ``log10(count + 1)``."""

    @arrow_udf("n_tokens bigint, n_known bigint, logs double, score double")
    def score_texts(texts: pa.Array) -> pa.Array:
        lexicon_fields, parameters, normalisers = model_bc.value
        block_scores = [
            _score_batch(
                texts[block],
                Lexicon(*lexicon_fields),
                LogBilinear(parameters),
                normalisers,
            )
            for block in iter_text_blocks(texts, _LOOKUP_BYTES)
        ]
        return pa.concat_arrays(block_scores)

    return score_texts(text)


def _score_batch(
    texts: pa.Array, lexicon: Lexicon, network: LogBilinear, normalisers: np.ndarray
) -> pa.StructArray:
    tokens = lexicon.tokens(texts)
    n_end_tokens = lexicon.symbol_counts[0]
    classes = slice(1, 1 + lexicon.n_classes)
    log_denominators = np.zeros(len(lexicon.symbol_counts))
    log_denominators[classes] = np.log10(
        lexicon.symbol_counts[classes] + lexicon.class_sizes[classes] + 1
    )
    log_counts = np.log10(lexicon.counts + 1)
    in_class_log_counts = np.where(lexicon.symbols <= lexicon.n_classes, log_counts, 0)

    def sum_over_common_words(values: np.ndarray) -> np.ndarray:
        return row_sums(np.append(values, 0.0)[tokens.entries], tokens.word_bounds)

    symbol_log_probs = network.log_probabilities(
        tokens.contexts, tokens.targets, normalisers
    ) / log(10)
    scores_if_unseen = row_sums(
        symbol_log_probs - log_denominators[tokens.targets], tokens.bounds
    )
    totals = {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": row_sums(tokens.entries >= 0, tokens.word_bounds)
        + (n_end_tokens > 0),
        "logs": sum_over_common_words(log_counts) + log10(n_end_tokens + 1),
        "score": scores_if_unseen + sum_over_common_words(in_class_log_counts),
    }
    return pa.record_batch(totals).to_struct_array()


def _rare_word_totals(
    keyed_docs: DataFrame, counts: DataFrame, model_bc: Broadcast
) -> DataFrame:
    """For each text, count the known words that were not broadcast and sum their log counts."""

    @arrow_udf("array<string>")
    def extract_rare_words(texts: pa.Array) -> pa.Array:
        lexicon, chunks = Lexicon(*model_bc.value[0]), []
        for block in iter_text_blocks(texts, _LOOKUP_BYTES):
            words, bounds, entries = lexicon.look_up(texts[block])
            is_rare = entries < 0
            chunks.append(
                to_list_array(
                    words.filter(is_rare), lengths_to_bounds(row_sums(is_rare, bounds))
                )
            )
        return pa.concat_arrays(chunks)

    rare_word_lists = keyed_docs.select(
        *_TEXT_KEY, extract_rare_words.asNondeterministic()("words").alias("rare")
    )
    rare_words = rare_word_lists.select(
        *_TEXT_KEY, posexplode("rare").alias("place", "word")
    )
    n_copies = count_if(col("place") == 0)
    return (
        rare_words.join(counts, "word", "left")
        .groupBy(*_TEXT_KEY)
        .agg(
            (count("count") / n_copies).cast("bigint").alias("rare_known"),
            (F.sum(F.log10(col("count") + 1)) / n_copies).alias("rare_logs"),
        )
    )
