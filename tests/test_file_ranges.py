"""Files read in ranges give the same lines, pieces and terms as whole files, wherever the ranges begin."""

import io
import random

import pyarrow as pa
import pytest

from tallyspark.operators import indexing
from tallyspark.sources import books
from tallyspark.sources.file_ranges import range_lines, range_pieces

PARTS = ["a", "word", "é", "漢", "😀", " ", "  ", "\n", "\r", "\r\n", "\t", " "]


@pytest.fixture
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choices(PARTS, k=draw.randrange(60))) for _ in range(150)]
    return [*made, "", " ", "   ", "\n", "\r\n", "a" * 90, "a  ", "  a", "\r\n" * 9]


@pytest.mark.parametrize("step", [1, 2, 3, 7, 50])
def test_every_byte_belongs_to_one_range(texts, step):
    for text in texts:
        data = text.encode()
        file, size = pa.BufferReader(data), len(data)
        ranges = [(at, min(at + step, size)) for at in range(0, max(size, 1), step)]
        lines = [line for start, end in ranges for line in range_lines(file, start, end, size)]
        assert lines == [x.removesuffix("\n") for x in io.StringIO(text, newline=None)], repr(text)
        pieces = [p for start, end in ranges for p in range_pieces(file, start, end, size, 5)]
        assert "".join(p for _, p in pieces) == text.rstrip(" ")
        assert all(p.startswith(" ") for at, p in pieces if at > 0)
        assert len(pieces) == len({at for at, _ in pieces}) and bool(pieces) == (text == "" or text.strip(" ") != "")


def test_several_tasks_read_one_large_file(spark, tmp_path, texts):
    folder = tmp_path / "books" / "deep"
    folder.mkdir(parents=True)
    named = {"one large.txt": "\n ".join(texts * 4), "_small.txt": "a b\nc", "empty.txt": "", "spaces.txt": "   "}
    for name, text in named.items():
        (folder / name).write_bytes(text.encode())
    root = str(tmp_path / "books")

    lines = sorted(map(tuple, books.read_corpus_lines(spark, root, range_bytes=1000).collect()))
    assert lines == sorted((doc, i, x.removesuffix("\n")) for doc, text in named.items() for i, x in enumerate(io.StringIO(text, newline=None)))

    pieces = books.read_corpus_pieces(spark, root, range_bytes=1000, piece_bytes=100)
    assert pieces.where("doc = 'one large.txt'").count() > 20
    assert sum(len(p) > 0 for p in pieces.where("doc = 'one large.txt'").rdd.glom().collect()) > 5
    whole = spark.createDataFrame(list(named.items()), "doc string, text string")
    for tokenize in (indexing.tokenize_letters, indexing.tokenize_ascii):
        counted = [sorted(map(tuple, indexing.term_frequencies(tokenize(x)).collect())) for x in (pieces, whole)]
        assert counted[0] == counted[1]
