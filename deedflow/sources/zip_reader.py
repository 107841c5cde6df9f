"""Executor-side ZIP extraction: read an archive into blocks of lines and error records for corrupt data."""

import codecs
import io
import lzma
import struct
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipFile, ZipInfo

BAD_ENCODING = "bad_encoding"
BAD_ENTRY = "bad_entry"
BAD_ARCHIVE = "bad_archive"

BLOCK_BYTES = 1 << 20
# Archives, inner ZIPs and members up to this size are loaded fully into memory.
IN_MEMORY_BYTES = 64 << 20

# Exceptions the standard library raises for a malformed, encrypted or unsupported ZIP.
_DAMAGE = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Block(NamedTuple):
    """Consecutive lines of a member, or an error record, with the name of the enclosing top-level archive entry."""

    member_no: int
    first_line_no: int | None = None
    lines: list[str] | None = None
    reason: str | None = None
    entry_name: str | None = None
    detail: str | None = None


class StorageError(Exception):
    """A storage I/O failure. Unlike corrupt data, this must fail the task so that Spark retries it."""


class _StorageErrorWrapper:
    """File wrapper that raises read errors as ``StorageError`` so they are not mistaken for corrupt data."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


class _EntrySplit(NamedTuple):
    """A numbered entry that overlaps a split. It spans ``parts`` splits; ``part`` is this split's index among them."""

    number: int
    entry: ZipInfo
    part: int
    parts: int


def extract_inner_zips(
    file: BinaryIO, piece: int, num_pieces: int, write: Callable[[Iterator[bytes]], str]
) -> Iterator[tuple[int, str]]:
    """Extract inner ZIPs that start in split ``piece`` and exceed the split size. Yield entry numbers and paths.

    A compressed entry can only be read sequentially, whereas the extracted copy lets each task seek to its own members.
    Corrupt entries are skipped here and reported by :func:`read_archive`.
    """

    def read_entry_chunks(entry: ZipInfo) -> Iterator[bytes]:
        try:
            yield from _chunks(archive, entry)
        except _DAMAGE as error:
            raise BadZipFile from error

    try:
        archive = ZipFile(_StorageErrorWrapper(file))
    except _DAMAGE:
        return
    piece_bytes = sum(entry.compress_size for entry in archive.infolist()) / num_pieces
    for entry_no, entry, part, _ in _assign_entries_to_split(
        archive, piece, num_pieces
    ):
        if part == 0 and _is_zip(entry) and entry.compress_size > piece_bytes:
            with suppress(BadZipFile):
                yield entry_no, write(read_entry_chunks(entry))


def read_archive(
    file: BinaryIO,
    size: int,
    piece: int = 0,
    num_pieces: int = 1,
    open_extracted: Callable[[int], BinaryIO | None] = lambda _: None,
) -> Iterator[Block]:
    """Read one of ``num_pieces`` contiguous splits of an archive, numbering its members from 1.

    An entry is assigned to the split it starts in, unless ``open_extracted`` returns a copy of it, in which case its
    members are distributed across the splits it spans. Non-UTF-8 members are skipped. Reading stops at corrupt data.
    """
    wrapped_file = _StorageErrorWrapper(file)
    entry, member_count = None, 0
    try:
        archive = ZipFile(
            io.BytesIO(wrapped_file.read()) if size <= IN_MEMORY_BYTES else wrapped_file
        )
        for entry_no, entry, part, num_parts in _assign_entries_to_split(
            archive, piece, num_pieces
        ):
            if extracted_file := open_extracted(entry_no):
                zip_file = ZipFile(_StorageErrorWrapper(extracted_file))
                candidates = [
                    split.entry
                    for split in _assign_entries_to_split(zip_file, part, num_parts)
                    if split.part == 0
                ]
            else:
                zip_file, candidates = (
                    _list_entry_members(archive, entry) if part == 0 else (archive, [])
                )
            for member in candidates:
                if member.filename.lower().endswith(".dat"):
                    yield from _read_member(
                        zip_file, member, member_count + 1, entry.filename
                    )
                    member_count += 1
    except _DAMAGE as error:
        reason, entry_name = (
            (BAD_ENTRY, entry.filename) if entry else (BAD_ARCHIVE, None)
        )
        yield Block(
            member_count + 1,
            reason=reason,
            entry_name=entry_name,
            detail=f"{type(error).__name__}: {error}",
        )


def _assign_entries_to_split(
    archive: ZipFile, piece: int, num_pieces: int
) -> Iterator[_EntrySplit]:
    total_bytes = sum(entry.compress_size for entry in archive.infolist()) + 1
    offset = 0
    for entry_no, entry in enumerate(archive.infolist()):
        first = offset * num_pieces // total_bytes
        last = (offset + entry.compress_size) * num_pieces // total_bytes
        if first <= piece <= last:
            yield _EntrySplit(entry_no, entry, piece - first, last - first + 1)
        offset += entry.compress_size


def _is_zip(entry: ZipInfo) -> bool:
    return entry.filename.lower().endswith(".zip")


def _list_entry_members(
    archive: ZipFile, entry: ZipInfo
) -> tuple[ZipFile, list[ZipInfo]]:
    """Return the ZIP to read from and the members to read: the entry itself, or its direct members if it is a ZIP."""
    if not _is_zip(entry):
        return archive, [entry]
    if entry.file_size <= IN_MEMORY_BYTES:
        inner_zip = ZipFile(io.BytesIO(archive.read(entry)))
    else:
        _verify_checksum(archive, entry)
        inner_zip = ZipFile(archive.open(entry))
    return inner_zip, inner_zip.infolist()


def _chunks(zip_file: ZipFile, entry: ZipInfo) -> Iterator[bytes]:
    with zip_file.open(entry) as stream:
        while chunk := stream.read(BLOCK_BYTES):
            yield chunk


def _verify_checksum(zip_file: ZipFile, entry: ZipInfo) -> None:
    """Read an entry to EOF, which raises on a checksum mismatch."""
    for _ in _chunks(zip_file, entry):
        pass


def _read_member(
    zip_file: ZipFile, member: ZipInfo, member_no: int, entry_name: str
) -> Iterator[Block]:
    """Yield all of a member's lines or none. A member too large for memory is validated first and then re-read."""
    try:
        text_chunks = codecs.iterdecode(_chunks(zip_file, member), "utf-8")
        if member.file_size <= IN_MEMORY_BYTES:
            text_chunks = list(text_chunks)
        else:
            for _ in text_chunks:
                pass
            text_chunks = codecs.iterdecode(_chunks(zip_file, member), "utf-8")
    except UnicodeDecodeError as error:
        _verify_checksum(zip_file, member)
        yield Block(
            member_no,
            reason=BAD_ENCODING,
            entry_name=entry_name,
            detail=f"{member.filename}: {error.reason}",
        )
        return

    line_no, buffer = 1, ""
    for chunk in text_chunks:
        if buffer:
            # Keep the last line buffered: it may continue in the next chunk, or end in the first half of a CRLF.
            *complete_lines, buffer = buffer.splitlines(keepends=True)
            if complete_lines:
                yield Block(
                    member_no,
                    line_no,
                    "".join(complete_lines).splitlines(),
                    entry_name=entry_name,
                )
                line_no += len(complete_lines)
        buffer += chunk
    yield Block(member_no, line_no, buffer.splitlines(), entry_name=entry_name)
