"""Parts of large text files by byte range, so that many tasks can read one file.

A range begins wherever a split happens to fall: inside a line, a word or a character. Each end is therefore moved on to the
next place where the text may be cut. Both neighbours of an end find the same place, so every byte belongs to one part
only. Line ends and spaces never occur inside a UTF-8 character, so characters stay whole too.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

#: Bytes read at a time while looking for a place to cut.
LOOK_BYTES = 65536


def _find(file, at: int, size: int, marks: bytes) -> int:
    """The first byte of ``file`` from ``at`` on that is one of ``marks``; ``size`` when there is none."""
    while at < size:
        block = file.read_at(LOOK_BYTES, at)
        found = [i for i in (block.find(m) for m in (marks[i:i + 1] for i in range(len(marks)))) if i >= 0]
        if found:
            return at + min(found)
        at += len(block)
    return size


def line_start(file, at: int, size: int) -> int:
    """Where the first line that begins at ``at`` or later starts. Lines end at LF, CR or CRLF."""
    if at <= 0 or at >= size:
        return min(max(at, 0), size)
    end = _find(file, at - 1, size, b"\r\n")
    return min(size, end + (2 if file.read_at(2, end) == b"\r\n" else 1))


def next_space(file, at: int, size: int) -> int:
    """The first space at ``at`` or later; the start of the file stays."""
    return _find(file, at, size, b" ") if at > 0 else 0


def text_end(file, size: int) -> int:
    """Size of the file without the spaces at its end."""
    while size > 0:
        start = max(0, size - LOOK_BYTES)
        kept = len(file.read_at(size - start, start).rstrip(b" "))
        if kept:
            return start + kept
        size = start
    return 0


def range_lines(file, start: int, end: int, size: int) -> Iterator[str]:
    """Lines that begin within a range, without their ends."""
    first, last = line_start(file, start, size), line_start(file, end, size)
    with io.TextIOWrapper(io.BytesIO(file.read_at(last - first, first)), "utf-8", "replace", newline=None) as lines:
        for line in lines:
            yield line.removesuffix("\n")


def range_pieces(file, start: int, end: int, size: int, piece_bytes: int) -> Iterator[tuple[int, str]]:
    """Place and text of the pieces that a range holds, each of about ``piece_bytes`` and cut before a space.

    All pieces of a file, joined, are its text without the spaces at its end. An empty file is one empty piece.
    """
    if size == 0:
        yield 0, ""
    size = text_end(file, size)
    first, last = next_space(file, start, size), next_space(file, end, size)
    data = file.read_at(last - first, first) if last > first else b""
    at = 0
    while at < len(data):
        cut = data.find(b" ", max(at + piece_bytes, 1))
        cut = len(data) if cut < 0 else cut
        yield first + at, data[at:cut].decode("utf-8", "replace")
        at = cut
