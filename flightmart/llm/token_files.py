"""Write and read a corpus as binary token files.

A tokenized corpus is a directory of token files plus a Parquet ``manifest`` that lists each file
and the global offset of its first token. Each task attempt writes its own files and only attempts
accepted by Spark are added to the manifest, so executor failures and task retries are safe.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, make_valid_utf8, octet_length

from flightmart.llm.arrays import to_binary_array, iter_chunk_slices, iter_text_blocks
from flightmart.llm.batches import use_small_batches
from flightmart.llm.columns import text_or_empty, text_fingerprint
from flightmart.llm.token_format import TokenFile, TokenFileWriter, resolve_location
from flightmart.llm.tokenizing import create_encoder
from flightmart.operators.running import with_running_total
from flightmart.sources.files import Folder
from flightmart.sources.scratch import workspace

_TASK_BYTES = 32 * 2**20
_ENCODING_BATCH_BYTES = 4 * 2**20
_IDS_PER_BATCH = 2**20
_DOCS_PER_LOOKUP = 2**14


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    ids_per_file: int = 2**24,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``path`` must not exist and must be accessible to PyArrow from every executor. The tokenizer
    does not add special tokens, but recognises any that appear literally in a text. Each file holds
    about ``ids_per_file`` token ids, and documents are never split across files.

    A null or empty text is encoded as ``end_id`` alone. Documents with a null ``doc_id`` sort
    first. Rows with duplicate ids are all written, ordered deterministically by text fingerprint.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    use_small_batches(spark)
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_partitions = max(
        ceil(total_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    sort_keys = col("doc_id"), text_fingerprint()
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    file_stats = sorted_texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        partial(_write_partition, folder.location, tokenizer, end_id, ids_per_file),
        "file string, task bigint, n_docs bigint, n_tokens bigint",
    )
    with workspace(spark) as work:
        n_tokens = col("n_tokens")
        task_bucket = floor(col("task") / 1000)
        files = with_running_total(
            work.store(file_stats), "end", n_tokens, [], "file", task_bucket
        )
        manifest = files.selectExpr(
            "file", "n_docs", "n_tokens", "`end` - n_tokens AS start"
        )
        manifest.write.parquet(f"{folder.location}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, regardless of their width on disk.
    """
    location = Folder(spark, path).location
    manifest = spark.read.parquet(f"{location}/manifest").select("file", "start")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_files, location),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_partition(
    location: str,
    tokenizer: Broadcast,
    end_id: int,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = create_encoder(tokenizer.value)
    task_context = TaskContext.get()
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    filesystem, directory = resolve_location(location)
    filesystem.create_dir(directory)

    def iter_encoded_blocks() -> Iterator[tuple]:
        n_ids = 0
        for batch in batches:
            for rows in iter_text_blocks(
                batch["text"], min(_ENCODING_BATCH_BYTES, ids_per_file)
            ):
                ids, bounds = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield n_ids // ids_per_file, batch["doc_id"][rows], ids, bounds
                n_ids += len(ids)

    for file_index, blocks in groupby(iter_encoded_blocks(), itemgetter(0)):
        file_name = f"{task_context.partitionId():08d}-{file_index:08d}-{task_context.taskAttemptId()}.tokens"
        writer = TokenFileWriter(
            filesystem.open_output_stream(f"{directory}/{file_name}"), id_bytes
        )
        for _, *block in blocks:
            writer.append(*block)
        writer.close()
        counts = {"n_docs": writer.n_docs, "n_tokens": writer.n_tokens}
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, "task": task_context.partitionId(), **counts}]
        )


def _read_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = resolve_location(location)
    for batch in batches:
        for entry in batch.to_pylist():
            with filesystem.open_input_file(
                f"{directory}/{entry['file']}"
            ) as input_file:
                yield from _read_documents(TokenFile(input_file), entry["start"])


def _read_documents(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    for start_doc in range(0, len(file), _DOCS_PER_LOOKUP):
        stop_doc = min(start_doc + _DOCS_PER_LOOKUP, len(file))
        doc_ids = file.doc_ids(start_doc, stop_doc)
        all_bounds = file.bounds(start_doc, stop_doc)
        for rows in iter_chunk_slices(np.diff(all_bounds), _IDS_PER_BATCH):
            bounds = all_bounds[rows.start : rows.stop + 1]
            ids = file.ids(bounds[0], bounds[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds - bounds[0]),
                }
            )
