"""Token ids of a corpus as flat binary files with document offsets.

Layout of a folder, one pair of files per partition, in ascending document
order:

``<part>.ids``
    The ids of the partition's documents, one after another, as little-endian
    unsigned integers: 2 bytes each if the vocabulary allows it, else 4.
``<part>.idx``
    Little-endian 64-bit integers: the n document ids (a null id is stored as
    the smallest integer), then n + 1 offsets into the ids, counted in ids.
``manifest``
    A Parquet table with one row per part and ``base``, the number of ids in
    all parts before it.  Offsets are local to a part, so parts are written
    independently; a document's global position is ``base`` plus its offset.

Files are named after the task attempt that wrote them and the manifest lists
only those of the attempts that succeeded, so retried and speculative tasks
never mix.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.tokenize_words import text_encoder, tokenizer_path
from cellar.session import work_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
NULL_ID = np.iinfo(np.int64).min

_MANIFEST = "part int, name string, width int, documents long, tokens long"


def _open(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _read(path: str, dtype: str) -> np.ndarray:
    """A binary file as an array: mapped into memory where the file system is
    mounted, read from the store otherwise."""
    fs, inner = _open(path)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        return np.memmap(inner, dtype=dtype, mode="r") if fs.get_file_info(inner).size else np.zeros(0, dtype=dtype)
    with fs.open_input_file(inner) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` of every row, append ``end_id`` and write the files
    described above in ascending ``doc_id`` order.  Returns the manifest.

    A null text counts as empty.  Null document ids come first.  Rows with
    equal ids stay neighbours in no defined order.  Columns other than
    ``doc_id`` and ``text`` are ignored.  An empty table gives an empty
    manifest.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}"
        fs, inner = _open(folder)
        fs.create_dir(inner, recursive=True)
        doc_ids, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        with fs.open_output_stream(f"{inner}/{name}.ids") as out:
            for batch in batches:
                ids, offsets = encoder.encode(batch.column(1))
                closed = np.insert(ids, offsets[1:], end_id)
                out.write(closed.astype(f"<u{width}").tobytes())
                doc_ids.append(batch.column(0).fill_null(NULL_ID).to_numpy())
                counts.append(np.diff(offsets) + 1)
        ids, offsets = np.concatenate(doc_ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        with fs.open_output_stream(f"{inner}/{name}.idx") as out:
            out.write(np.concatenate([ids, offsets]).astype("<i8").tobytes())
        if len(ids):
            row = [task.partitionId(), name, width, len(ids), int(offsets[-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                names=["part", "name", "width", "documents", "tokens"],
            )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _MANIFEST).write.mode("overwrite").parquet(f"{folder}/parts")
    # One row per file: small enough for one ordered pass.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = spark.read.parquet(f"{folder}/parts").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    based.write.mode("overwrite").parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids``, little-endian unsigned
    32-bit integers in one binary value."""
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{folder}/{row['name']}"
                ids, index = _read(f"{path}.ids", f"<u{row['width']}"), _read(f"{path}.idx", "<i8")
                n = row["documents"]
                doc_ids, offsets = index[:n], index[n:]
                begin = 0
                while begin < n:  # about a million ids at a time
                    end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + (1 << 20), side="right")) - 1)
                    end = min(end, n)
                    part = ids[offsets[begin] : offsets[end]].astype("<u4")
                    local = ((offsets[begin : end + 1] - offsets[begin]) * 4).astype(np.int32)
                    found = np.asarray(doc_ids[begin:end])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(found, mask=found == NULL_ID),
                            pa.array(offsets[begin:end] + row["base"]),
                            pa.array(np.diff(offsets[begin : end + 1])),
                            pa.Array.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer(local), pa.py_buffer(part)]),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    begin = end

    manifest = spark.read.parquet(f"{folder}/manifest")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(n, "part").mapInArrow(read, schema)


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents and report, from the files, each
    document's position, token count and checksum."""
    folder = work_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, tokenizer_path(TOKENIZER))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
