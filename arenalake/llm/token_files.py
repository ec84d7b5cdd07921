"""Token ids as flat binary files that training code can memory-map.

A written folder holds

* ``files/``: for each part one file of unsigned little-endian token ids
  (16 bits when the vocabulary fits, else 32) and one of 64-bit offsets, where
  offset i is the first id of the part's i-th document and the last one the end;
* ``documents/``: Parquet with one row per document: part, file, its number in the part;
* ``parts/``: Parquet with one row per part: ``base``, the number of ids in all parts before it.

Documents lie in ascending order of ``doc_id`` (null first; equal ids by text).
The tables name only files of tasks that succeeded, so a repeated or
speculative task leaves an unlisted file and no wrong row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalake.llm.encoders import with_end, word_encoder
from arenalake.llm.textbytes import slices, text_bytes

LISTED = "part int, file string, width int, number long, doc_id long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` of every row of ``docs`` (doc_id, text) and write the ids to the new ``folder``.

    Null texts count as empty and give ``end_id`` alone, which ends every
    document. Rows that share a doc_id each keep an entry. An empty table gives
    empty tables. ``folder`` is shared storage that pyarrow can open.
    """
    files = f"{folder}/files"
    store, path = fs.FileSystem.from_uri(files)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, out, end, offsets = TaskContext.get().partitionId(), word_encoder(tokenizer), None, 0, [np.zeros(1, np.int64)]
        width = 2 if encoder.library.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        name, number = f"{part:06d}-{uuid.uuid4().hex}", 0
        for batch in slices(batches):
            if out is None:
                store, path = fs.FileSystem.from_uri(files)
                out = store.open_output_stream(f"{path}/{name}.ids")
            ids, bounds = with_end(*encoder.encode(*text_bytes(batch.column("text"))), end_id)
            out.write(ids.astype(f"<u{width}").tobytes())
            offsets.append(bounds[1:] + end)
            end += len(ids)
            n = batch.num_rows
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(n, part, np.int32)), "file": pa.array([name] * n, pa.string()), "width": pa.array(np.full(n, width, np.int32)),
                "number": pa.array(np.arange(number, number + n)), "doc_id": batch.column("doc_id").cast(pa.int64()), "n_tokens": pa.array(np.diff(bounds)),
            })
            number += n
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}/{name}.offsets") as to:
                to.write(np.concatenate(offsets).astype("<i8").tobytes())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, LISTED).write.parquet(f"{folder}/documents")
    totals = docs.sparkSession.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    totals.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base")).write.parquet(f"{folder}/parts")


def mapped(uri: str, kind: str) -> np.ndarray:
    """A file's numbers: memory-mapped where the folder is mounted, else read from its store."""
    store, path = fs.FileSystem.from_uri(uri)
    if not store.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def map_documents(spark: SparkSession, folder: str, of_ids, schema: str) -> DataFrame:
    """Read a written folder: doc_id, start (ids of all documents before it), n_tokens and the columns that ``of_ids`` makes.

    ``of_ids`` takes a list of id arrays, views of the mapped file, and returns
    a dict of columns as ``schema`` names them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids, offsets = None, None, None
        for batch in batches:
            rows, first, count, views = batch.to_pydict(), [], [], []
            for file, width, number in zip(rows["file"], rows["width"], rows["number"], strict=True):
                if file != name:
                    name, ids, offsets = file, mapped(f"{folder}/files/{file}.ids", f"<u{width}"), mapped(f"{folder}/files/{file}.offsets", "<i8")
                a, b = int(offsets[number]), int(offsets[number + 1])
                first.append(a)
                count.append(b - a)
                views.append(ids[a:b])
            yield pa.RecordBatch.from_pydict({"part": batch.column("part"), "doc_id": batch.column("doc_id"), "first": pa.array(first, pa.int64()), "n_tokens": pa.array(count, pa.int64())} | of_ids(views))

    listed = spark.read.parquet(f"{folder}/documents").select("part", "file", "width", "number", "doc_id")
    found = listed.mapInArrow(read, f"part int, doc_id long, first long, n_tokens long, {schema}")
    made = [c for c in found.columns if c not in ("part", "doc_id", "first", "n_tokens")]
    return found.join(spark.read.parquet(f"{folder}/parts"), "part").select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", *made)
