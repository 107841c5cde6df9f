"""Executor-side CSV reading: find the records that start in one split of a file.

A line break ends a record unless it is inside quotes, and only odd-length runs of quotes affect the quote state. At
the start of a field, such a run toggles the state. Anywhere else it is either a closing quote or literal text, so it
resets the state to unquoted regardless of earlier input. A stray quote therefore cannot corrupt the rest of the file.

A split is a byte range and contains the lines that start within it.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# Read size at a split boundary, where a few lines are usually enough to determine the quote state.
EDGE_BYTES = 16 << 10
# Data after an unclosed quote is emitted in chunks of about this size, none of which is a well-formed record.
MAX_RECORD_BYTES = 64 << 20

_QUOTE, _COMMA, _LINE_FEED = b'",\n'


def ends_in_quotes(file: BinaryIO, start: int, stop: int) -> tuple[bool, bool]:
    """Return whether a split ends inside quotes, as a pair: (if it starts outside quotes, if it starts inside)."""

    def scan_end_states(offset: int) -> tuple[bool, bool]:
        states = False, True
        for block in _read_line_blocks(file, offset, stop):
            states = tuple(
                _find_record_ends(block, in_quotes)[1] for in_quotes in states
            )
        return states

    tail_states = scan_end_states(max(start, stop - EDGE_BYTES))
    return tail_states if tail_states[0] == tail_states[1] else scan_end_states(start)


def read_records(
    file: BinaryIO, start: int, stop: int, in_quotes: bool
) -> Iterator[pa.Array]:
    """Yield the records that start in a split, including line breaks, given the split's initial quote state."""
    remainder = b""
    for block, record_ends in _read_record_blocks(file, start, stop, in_quotes):
        data = remainder + block
        offsets = np.append(0, record_ends + len(remainder)).astype(np.int32)
        yield pa.Array.from_buffers(
            pa.binary(),
            len(record_ends),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        remainder = data[offsets[-1] :]
        if len(remainder) > MAX_RECORD_BYTES:
            yield pa.array([remainder])
            remainder = b""
    if remainder:
        yield pa.array([remainder])


def _read_record_blocks(
    file: BinaryIO, start: int, stop: int, in_quotes: bool
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield a split's blocks with their record end offsets.

    Skips a record that started in an earlier split, and reads past ``stop`` to complete the last record.
    """
    has_started = not in_quotes
    for block in _read_line_blocks(file, start, stop):
        record_ends, in_quotes = _find_record_ends(block, in_quotes)
        if has_started:
            yield block, record_ends
        elif len(record_ends):
            has_started = True
            yield block[record_ends[0] :], record_ends[1:] - record_ends[0]
    while (
        has_started and in_quotes and (block := file.read(EDGE_BYTES) + file.readline())
    ):
        record_ends = _find_record_ends(block, in_quotes)[0][:1]
        in_quotes = not len(record_ends)
        yield block if in_quotes else block[: record_ends[0]], record_ends


def _read_line_blocks(file: BinaryIO, start: int, stop: int) -> Iterator[bytes]:
    """Yield blocks of the lines that start in ``[start, stop)``. A non-seekable file must be read as one split."""
    position = max(start - 1, 0)
    if file.seekable():
        file.seek(position)
    if start:
        position += len(file.readline())
    while position < stop and (
        block := file.read(min(BLOCK_BYTES, stop - position) - 1) + file.readline()
    ):
        yield block if position else block.removeprefix(BOM_UTF8)
        position += len(block)


def _find_record_ends(lines: bytes, in_quotes: bool) -> tuple[np.ndarray, bool]:
    """Return the record end offsets in a block of complete lines, and whether the block ends inside quotes."""
    data = np.frombuffer(b"\n" + lines, np.uint8)
    before_run, run_end = (
        np.flatnonzero(np.diff(data == _QUOTE, append=False)).reshape(-1, 2).T
    )
    odd_runs = before_run[(run_end - before_run) % 2 == 1]
    run_numbers = np.arange(1, len(odd_runs) + 1)
    at_field_start = np.isin(data[odd_runs], (_COMMA, _LINE_FEED))
    last_reset = np.maximum.accumulate(
        np.where(at_field_start, -int(in_quotes), run_numbers)
    )
    states = np.append(in_quotes, (run_numbers - last_reset) % 2 == 1)
    line_breaks = np.flatnonzero(data == _LINE_FEED)[1:]
    return line_breaks[~states[np.searchsorted(odd_runs, line_breaks)]], bool(
        states[-1]
    )
