"""Book corpora: a fetched-file table, or a folder tree of plain-text files.

Documents are named by the base name of their path, so files that share a base name in
different folders form one document and their counts add up.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import base_name, text_pieces
from tallyspark.session import fix_rows
from tallyspark.sources import file_ranges

# Documents are cut into pieces of about this many characters before tokenizing.
PIECE_CHARS = 65536
# Up to this many distinct paths, the latest-version list is broadcast to the scan.
VERSIONS_BROADCAST_PATHS = 500_000
# Characters of text that a task reading files gathers before it hands rows on; a row counts as ROW_CHARS more.
CHUNK_CHARS = 8_000_000
ROW_CHARS = 100
# Files are read in ranges of this many bytes, each by its own task.
RANGE_BYTES = 32 << 20


def latest_book_files(book_files: DataFrame) -> DataFrame:
    """One row per path with the content of its latest ``fetched_at``.

    Among rows of one path fetched at the same time, the one with the greatest MD5 digest of its
    content wins (any fixed rule would do; this one needs no comparison of whole texts).
    """
    latest = latest_versions(book_files)
    rows = book_files.select("path", "fetched_at", F.md5("content").alias("version"), "content")
    kept = rows.join(latest, ["path", "fetched_at", "version"], "left_semi")
    return kept.select("path", "fetched_at", "content").distinct()


def latest_versions(book_files: DataFrame) -> DataFrame:
    """``path, fetched_at, version``: each path's latest fetch, ``version`` the content's MD5.

    One small row per path; broadcast when the number of paths is at most
    ``VERSIONS_BROADCAST_PATHS`` (counted on the path column alone), joined by a shuffle beyond.
    """
    versions = book_files.select("path", "fetched_at", F.md5("content").alias("version"))
    latest = versions.groupBy("path").agg(F.max(F.struct("fetched_at", "version")).alias("v")).select(
        "path", F.col("v.fetched_at").alias("fetched_at"), F.col("v.version").alias("version"))
    if book_files.select("path").distinct().count() <= VERSIONS_BROADCAST_PATHS:
        return F.broadcast(latest)
    return latest


def latest_pieces(book_files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``path, fetched_at, version, piece, text``: the latest version of every path, in pieces.

    Each file's text is cut into pieces of about ``piece_chars`` characters (always before a
    space, see :func:`text_pieces`) while it is scanned; only pieces of the latest version are
    kept, and copies of a file fetched twice collapse piece by piece. The de-duplicating shuffle
    is keyed by piece, so one very large document is tokenized by many tasks, and no row ever
    carries more than a piece.
    """
    return version_pieces(book_files, latest_versions(book_files), ("path", "fetched_at", "version"), piece_chars)


def version_pieces(book_files: DataFrame, versions: DataFrame, by: tuple[str, ...], piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``*by, piece, text``: the texts of ``versions`` (path, fetched_at, version and further columns) in pieces, copies once.

    ``by`` names the columns that identify a version.
    """
    rows = book_files.select("path", "fetched_at", F.md5("content").alias("version"), "content")
    kept = rows.join(versions, ["path", "fetched_at", "version"])
    return kept.select(*by, F.posexplode(text_pieces("content", piece_chars)).alias("piece", "text")).distinct()


def _placed(book_files: DataFrame) -> DataFrame | None:
    """``book_files`` with the place of each row in its Parquet ``file``; None if the rows aren't read from such files."""
    try:
        return book_files.select("path", "fetched_at", "content", F.col("_metadata.file_path").alias("file"),
                                 F.col("_metadata.row_index").alias("row")).where("path IS NOT NULL")
    except AnalysisException:
        return None


def latest_texts(book_files: DataFrame) -> DataFrame:
    """``path, content``: the whole text of every path's latest fetch, chosen as in :func:`corpus_docs`."""
    placed = _placed(book_files)
    if placed is None:
        return latest_book_files(book_files).select("path", "content")
    return placed.join(_latest_places(placed), ["file", "row"], "left_semi").select("path", "content")


def _latest_places(placed: DataFrame) -> DataFrame:
    """``file, row`` of each path's latest fetch; broadcast when the number of paths is checked to be small."""
    latest = (placed.groupBy("path").agg(F.max(F.struct("fetched_at", "file", "row")).alias("v"))
              .select("v.file", "v.row"))
    paths = placed.select("path").distinct().limit(VERSIONS_BROADCAST_PATHS + 1).count()
    return F.broadcast(latest) if paths <= VERSIONS_BROADCAST_PATHS else latest


def corpus_docs(book_files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc, piece, text``: the latest content of every path, named by base name, in pieces."""
    return path_pieces(book_files, piece_chars).select(base_name("path").alias("doc"), "piece", "text")


def path_pieces(book_files: DataFrame, piece_chars: int = PIECE_CHARS, together: int = 1) -> DataFrame:
    """``path, piece, text``: the latest content of every path, in pieces.

    Of a table read from Parquet files, the row to keep is chosen by its place in the files, so every text is read
    once and only places are compared; of rows fetched at the same time the last one stays. Other tables go through
    :func:`latest_pieces`. Pieces move to other tasks only where fewer splits hold rows than there are cores, ``together``
    neighbours at a time. A large file may be cut into many splits and yet have all its rows in one.
    """
    placed = _placed(book_files)
    if placed is None:
        return latest_pieces(book_files, piece_chars).select("path", "piece", "text")
    pieces = placed.join(_latest_places(placed), ["file", "row"], "left_semi").select(
        "path", F.posexplode(text_pieces("content", piece_chars)).alias("piece", "text"))
    cores = book_files.sparkSession.sparkContext.defaultParallelism
    filled = placed.select(F.spark_partition_id().alias("split")).distinct().count()
    return pieces.repartition(2 * cores, "path", F.floor(F.col("piece") / together)) if filled < cores else pieces


def _file_system(root: str):
    """The pyarrow file system behind ``root`` and the path of ``root`` inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(root if "://" in root else "file://" + posixpath.abspath(root))


def list_files(root: str) -> list[str]:
    """Every regular file below ``root``, as paths inside its file system, sorted.

    Hidden names are kept: a book file may well start with '_' or '.', which Spark's own file
    sources skip. Runs where it is called; :func:`read_corpus_lines` lists in parallel instead.
    """
    from pyarrow import fs

    filesystem, base = _file_system(root)
    infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
    return sorted(i.path for i in infos if i.type == fs.FileType.File)


def _list_below(root: str):
    """The per-task lister for ``mapInPandas``: every file below each given folder, with its size."""

    def walk(batches):
        import posixpath as pp

        import pandas
        from pyarrow import fs as pafs

        uri = root if "://" in root else "file://" + pp.abspath(root)
        filesystem, _ = pafs.FileSystem.from_uri(uri)
        for pdf in batches:
            found = []
            for folder in pdf["path"]:
                infos = filesystem.get_file_info(pafs.FileSelector(folder, recursive=True))
                found.extend((i.path, i.size) for i in infos if i.type == pafs.FileType.File)
            if found:
                yield pandas.DataFrame(found, columns=["path", "size"])

    return walk


def _read_files(root: str, by_line: bool, chunk_chars: int = CHUNK_CHARS):
    """The per-task reader for ``mapInPandas``; self-contained, so executors need only pyarrow.

    Files are read as streams and rows are handed on once they hold ``chunk_chars`` characters, so a task never keeps
    more than that and one row, however many files it reads.
    """

    def read(batches):
        import io
        import posixpath as pp

        import pandas
        from pyarrow import fs as pafs

        uri = root if "://" in root else "file://" + pp.abspath(root)
        filesystem, _ = pafs.FileSystem.from_uri(uri)

        def frame(rows):
            return pandas.DataFrame(rows, columns=["doc", "line_no", "text"])

        rows, held = [], 0
        for pdf in batches:
            for path in pdf["path"]:
                name = pp.basename(path)
                # newline=None ends lines at LF, CR and CRLF; "" leaves the text as it is.
                with io.TextIOWrapper(filesystem.open_input_stream(path), "utf-8", "replace",
                                      newline=None if by_line else "") as stream:
                    for number, text in enumerate(stream if by_line else [stream.read()]):
                        rows.append((name, number, text.removesuffix("\n") if by_line else text))
                        held += len(text) + ROW_CHARS
                        if held >= chunk_chars:
                            yield frame(rows)
                            rows, held = [], 0
        if rows:
            yield frame(rows)

    return read


def _paths_frame(spark: SparkSession, root: str) -> DataFrame:
    """``path, size`` of every file below ``root``: the top level is listed here, each folder in a task."""
    from pyarrow import fs

    filesystem, base = _file_system(root)
    top = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
    files = [(i.path, i.size) for i in top if i.type == fs.FileType.File]
    folders = [i.path for i in top if i.type == fs.FileType.Directory]
    n = max(1, spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(p,) for p in folders], "path string")
    paths = listed.repartition(max(1, min(len(folders), n))).mapInPandas(_list_below(root), "path string, size long")
    if files:
        paths = paths.unionByName(spark.createDataFrame(files, "path string, size long"))
    return paths.repartition(n * 4)


def _ranges(paths: DataFrame, range_bytes: int) -> DataFrame:
    """``path, size, start, end``: every file in ranges of at most ``range_bytes``, dealt out to all tasks."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = paths.select("path", "size", F.explode(starts).alias("start"))
    cores = paths.sparkSession.sparkContext.defaultParallelism
    return ranges.select("*", F.least(F.col("start") + range_bytes, "size").alias("end")).repartition(4 * cores, "path", "start")


def _read_ranges(root: str, rows_of, columns: list[str], chunk_chars: int = CHUNK_CHARS):
    """The per-task reader of file ranges: ``path, start`` and what ``rows_of`` makes of each, in bounded chunks."""
    def read(batches):
        import pandas

        filesystem, _ = _file_system(root)
        rows, held = [], 0
        for pdf in batches:
            for path, size, start, end in pdf[["path", "size", "start", "end"]].itertuples(index=False):
                with filesystem.open_input_file(path) as file:
                    for row in rows_of(file, start, end, size):
                        rows.append((path, start, *row))
                        held += len(str(row[-1])) + ROW_CHARS
                        if held >= chunk_chars:
                            yield pandas.DataFrame(rows, columns=["path", "start", *columns])
                            rows, held = [], 0
        yield pandas.DataFrame(rows, columns=["path", "start", *columns])

    return read


def read_corpus_lines(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``doc, line_no, text``: every line of every file below ``root``, tagged with its base name.

    Lines end at LF, CR or CRLF, as a Hadoop line reader splits them; an empty file gives no
    line. Files are read in parallel by the executors, one task per group of files; larger files than ``range_bytes`` are
    read by several tasks. Those count the lines of each range first, so that numbers run through the file.
    """
    from pyspark.sql import Window

    paths = fix_rows(_paths_frame(spark, root))
    small = paths.where(F.col("size") <= range_bytes).mapInPandas(
        _read_files(root, by_line=True), "doc string, line_no long, text string")
    ranges = _ranges(paths.where(F.col("size") > range_bytes), range_bytes)

    def count(file, start, end, size):
        yield (sum(1 for _ in file_ranges.range_lines(file, start, end, size)),)

    def lines(file, start, end, size):
        return enumerate(file_ranges.range_lines(file, start, end, size))

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.mapInPandas(_read_ranges(root, count, ["n"]), "path string, start long, n long").select(
        "path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    large = ranges.mapInPandas(_read_ranges(root, lines, ["n", "text"]), "path string, start long, n long, text string")
    numbered = large.join(counts, ["path", "start"]).select(base_name("path").alias("doc"), (F.col("before") + F.col("n")).alias("line_no"), "text")
    return small.unionByName(numbered)


def read_corpus_pieces(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES, piece_bytes: int = PIECE_CHARS) -> DataFrame:
    """``doc, piece, text``: the text of every file below ``root``, cut before spaces into pieces of about ``piece_bytes``.

    Both tokenizers read the pieces as they read whole files. A file of any size is read by as many tasks as it
    has ranges, and no row holds more than a piece and the word that runs on. ``piece`` is 0 for the first one of a file.
    """
    def pieces(file, start, end, size):
        return file_ranges.range_pieces(file, start, end, size, piece_bytes)

    found = _ranges(_paths_frame(spark, root), range_bytes).mapInPandas(
        _read_ranges(root, pieces, ["piece", "text"]), "path string, start long, piece long, text string")
    return found.select(base_name("path").alias("doc"), "piece", "text")


def read_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """``doc, text``: one row per file below ``root`` holding its whole text, named by base name.

    For files that fit a row; :func:`read_corpus_pieces` reads larger ones.
    """
    return _paths_frame(spark, root).mapInPandas(
        _read_files(root, by_line=False), "doc string, line_no long, text string"
    ).select("doc", "text")
