"""Read and write token ids as compressed binary files with random access by document.

A folder contains shards in ascending document id order, plus a manifest. Each shard is a seekable
Zstandard file with one checksummed frame per document, holding its token ids as little-endian
unsigned integers. The shard's metadata (``note``) stores the bytes per token id, the number of
leading documents with a null id, and the remaining document ids, all as 64-bit integers.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import CUMULATIVE_FRAME, over
from tallyhouse.llm.encoders import Encoder
from tallyhouse.llm.files import (
    MANIFEST_DIR,
    write_manifest,
    new_file,
    open_file,
    require_empty_folder,
)
from tallyhouse.llm.seekable import FrameReader, FrameWriter
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    repartition_file_list,
    slice_by_bytes,
)
from tallyhouse.llm.words import lengths_to_offsets
from tallyhouse.sources.folders import StorageDirectory, materialise

_SHARD_SCHEMA = "shard string, first_id long, last_id long, documents long, tokens long"
_SHARD_STAT_COLUMNS = ("first_id", "last_id", "documents", "tokens")
_SHARD_ARROW_SCHEMA = pa.schema(
    {"shard": pa.string()} | dict.fromkeys(_SHARD_STAT_COLUMNS, pa.int64())
)
_MAX_SHARD_DOCUMENTS = 1_000_000


def write_token_files(
    docs: DataFrame,
    output_path: str,
    encoder: Encoder,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and write shards in ascending document id order.

    ``output_path`` must be new or empty. Returns the manifest, which is written last and has one
    row per ``shard`` with ``first_id``, ``last_id``, ``documents``, ``tokens`` and ``start`` (the
    shard's global token offset).

    A null text is treated as empty and produces only the end id. Null ids sort first. Rows with
    duplicate ids are all written, ordered deterministically by text hash. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    folder = require_empty_folder(docs.sparkSession, output_path)
    bytes_per_token = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        end_bytes = end_id.to_bytes(bytes_per_token, "little")
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            token_lists = broadcast_encoder.value.encode(rows["text"])
            tokens = token_lists.values.to_numpy().astype(f"<u{bytes_per_token}")
            for doc_id, (start, stop) in zip(
                rows["id"].to_pylist(), pairwise(token_lists.offsets.tolist())
            ):
                yield doc_id, tokens[start:stop].tobytes() + end_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode_documents(batches)
        for shard_index, first_doc in enumerate(documents):
            # File names and contents are deterministic, so task retries are idempotent.
            shard_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{shard_index:06d}.zst"
            )
            with new_file(f"{folder}/shards/{shard_name}") as stream:
                writer = FrameWriter(stream, level)
                stats = _write_shard_frames(
                    writer, chain([first_doc], documents), bytes_per_token, shard_bytes
                )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_name} | stats], _SHARD_ARROW_SCHEMA
            )

    rows = docs.select(F.col(id_column).cast("long"), text_column).toDF("id", "text")
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    shards = materialise(map_batches(rows, write_partition, _SHARD_SCHEMA), "shards")
    start_expr = f"sum(tokens) {over([], 'shard', CUMULATIVE_FRAME)} - tokens AS start"
    return write_manifest(shards.selectExpr("*", start_expr), folder)


def _write_shard_frames(
    writer: FrameWriter,
    documents: Iterator[tuple[int | None, bytes]],
    bytes_per_token: int,
    shard_bytes: int,
) -> dict:
    ids, num_tokens = [], 0
    for doc_id, content in documents:
        writer.add(content)
        ids.append(doc_id)
        num_tokens += len(content) // bytes_per_token
        if writer.size >= shard_bytes or len(ids) >= _MAX_SHARD_DOCUMENTS:
            break
    non_null_ids = [doc_id for doc_id in ids if doc_id is not None]
    writer.finish(
        np.array(
            [bytes_per_token, len(ids) - len(non_null_ids), *non_null_ids], "<i8"
        ).tobytes()
    )
    first_id = min(non_null_ids, default=None)
    last_id = max(non_null_ids, default=None)
    return {
        "first_id": first_id,
        "last_id": last_id,
        "documents": len(ids),
        "tokens": num_tokens,
    }


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``.

    Returns ``doc_id``, ``start`` (the document's global token offset) and ``token_ids``. Only the
    relevant shards are opened and only the requested frames decompressed. A checksum mismatch fails
    the job. Ids not found in the files are skipped. With ``packed``, token ids are returned as
    binary, four little-endian bytes per id.
    """
    shards = spark.read.parquet(f"{folder}/{MANIFEST_DIR}")
    wanted = None if doc_ids is None else np.unique(np.asarray(doc_ids, np.int64))
    if wanted is not None:
        matching_shards = map_batches(
            shards, partial(_prune_shards, wanted), shards.schema.toDDL()
        )
        shards = materialise(matching_shards, "shards")
    return map_batches(
        repartition_file_list(shards, "shard"),
        partial(_read_shards, StorageDirectory(spark, folder).uri, wanted, packed),
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def _prune_shards(
    wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards_with_ids = batch.drop_null()
        range_starts = wanted.searchsorted(shards_with_ids["first_id"], "left")
        yield shards_with_ids.filter(
            range_starts < wanted.searchsorted(shards_with_ids["last_id"], "right")
        )


def _read_shards(
    folder: str,
    wanted: np.ndarray | None,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        with open_file(f"{folder}/shards/{shard['shard']}") as file:
            try:
                yield from _read_documents(
                    FrameReader(file), shard["start"], wanted, packed
                )
            except ValueError as exc:
                raise ValueError(f"{shard['shard']}: {exc}") from exc


def _read_documents(
    reader: FrameReader, shard_offset: int, wanted: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    (bytes_per_token, null_id_count), non_null_ids = np.split(
        np.frombuffer(reader.note, "<i8"), [2]
    )
    ids = pa.concat_arrays(
        [pa.nulls(null_id_count, pa.int64()), pa.array(non_null_ids)]
    )
    selected_frames = np.arange(len(ids))
    if wanted is not None:
        selected_frames = null_id_count + np.flatnonzero(np.isin(non_null_ids, wanted))
    batch_ids = np.cumsum(np.diff(reader.bounds)[selected_frames]) // SLICE_BYTES
    for frame_indices in np.split(
        selected_frames, np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        contents = [reader.read(frame_index) for frame_index in frame_indices.tolist()]
        tokens = np.frombuffer(b"".join(contents), f"<u{bytes_per_token}").astype("<i4")
        offsets = lengths_to_offsets(
            [len(content) // bytes_per_token for content in contents]
        )
        if packed:
            token_ids = pa.array(
                [tokens[start:stop].tobytes() for start, stop in pairwise(offsets)],
                pa.binary(),
            )
        else:
            token_ids = pa.ListArray.from_arrays(offsets, tokens)
        starts = shard_offset + reader.bounds[frame_indices] // bytes_per_token
        columns = {
            "doc_id": ids.take(frame_indices),
            "start": starts,
            "token_ids": token_ids,
        }
        yield pa.record_batch(columns)
