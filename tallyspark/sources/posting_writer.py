"""A Spark data source that writes posting-list text, one line per term, however long a term's list is.

Rows ``term, doc, freq`` arrive sorted, and a line is written pair by pair. So a term found in every document never needs a
row, or memory, that holds its whole list. Tasks write to files of their own below ``_attempts``; only when all of them are
done do these become part files, so a task that fails or runs twice leaves nothing in the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

ATTEMPTS = "_attempts"


def _open_folder(path: str):
    """The pyarrow file system of a folder and its path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else "file://" + path)


@dataclass
class _Written(WriterCommitMessage):
    partition: int
    attempt: str


class _PostingWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        filesystem, folder = _open_folder(self.path)
        partition, attempt = TaskContext.get().partitionId(), f"{folder}/{ATTEMPTS}/{uuid.uuid4().hex}"
        term = None
        with filesystem.open_output_stream(attempt) as out:
            for batch in iterator:
                columns = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("term", "doc", "freq"))
                for found, rows in groupby(zip(*columns), key=lambda row: row[0]):
                    start = "" if found == term else f"{found}\t" if term is None else f"\n{found}\t"
                    out.write((start + "".join(f"{doc} {freq} " for _, doc, freq in rows)).encode())
                    term = found
            if term is not None:
                out.write(b"\n")
        return _Written(partition, "" if term is None else attempt)

    def commit(self, messages: list[_Written | None]) -> None:
        filesystem, folder = _open_folder(self.path)
        for done in messages:
            if done is not None and done.attempt:
                filesystem.move(done.attempt, f"{folder}/part-{done.partition:05d}.txt")
        filesystem.open_output_stream(f"{folder}/_SUCCESS").close()


class PostingText(DataSource):
    """``df.write.format("posting_text").mode("append").save(path)`` for rows sorted by term, then in posting order."""

    @classmethod
    def name(cls) -> str:
        return "posting_text"

    def writer(self, schema, overwrite: bool) -> _PostingWriter:
        return _PostingWriter(self.options["path"])


def write_postings(tf: DataFrame, path: str) -> None:
    """Write ``term, doc, freq`` as posting text: lines by term, each with its highest counts first, ties by document.

    Part files are in term order too. A folder that exists already is refused. Names must not hold white space.
    """
    from pyarrow import fs

    filesystem, folder = _open_folder(path)
    if filesystem.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists already")
    filesystem.create_dir(f"{folder}/{ATTEMPTS}")
    tf.sparkSession.dataSource.register(PostingText)
    rows = tf.select("term", "doc", F.col("freq").cast("long").alias("freq"))
    rows.repartitionByRange("term").sortWithinPartitions("term", F.desc("freq"), "doc").write.format("posting_text").mode("append").save(path)
