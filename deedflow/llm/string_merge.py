"""LCP-aware merging of sorted strings, which skips bytes already known to be equal (Ng and Kakehi, 2008).

Strings are the rows of a byte matrix. Each has the length of its longest common prefix (LCP) with the previous row.
"""

from array import array
from collections.abc import Sequence

import numpy as np

# An offset-value code uses two bytes for the word's offset in its string and the remaining bytes for its value.
_WORD_BYTES, _EXHAUSTED = 6, 0xFFFF


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows in ascending order."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, in bytes, or 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def decode_front_coding(strings: np.ndarray, lcp: np.ndarray) -> None:
    """Decode front coding in place by filling in the prefix that each row shares with the previous row."""
    rows = np.flatnonzero(lcp)
    for column in range(lcp.max(initial=0)):
        rows = rows[lcp[rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(rows, prepend=-1) > 1, rows - 1, 0)
        )
        strings[rows, column] = strings[source_rows, column]


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, bounds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by consecutive ``bounds``. Return the sort order and its LCP array.

    Uses a loser tree in which each node stores the loser of its comparison, encoded as the first word that differs from
    the winner. Along the path from the most recently consumed run to the root, that winner is always the last string
    emitted. Comparing two offset-value codes is therefore enough, and only a tie needs to read the subsequent words.
    """
    num_strings = len(strings)
    num_runs = len(bounds) - 1
    run_sizes = np.diff(bounds)
    code_table = _compute_offset_value_codes(strings, num_runs)
    codes = memoryview(code_table.ravel())
    num_words = code_table.shape[1]
    # A cursor is a flat index into the code table. An exhausted run points to its sentinel row at the end of the table.
    cursors = np.append(np.arange(num_strings) * num_words + lcp // _WORD_BYTES, 0)
    sentinels = (num_strings + np.arange(num_runs)) * num_words
    next_cursors = cursors[1:].copy()
    next_cursors[np.asarray(bounds[1:])[run_sizes > 0] - 1] = sentinels[run_sizes > 0]
    root_paths = [
        [leaf >> height for height in range(1, leaf.bit_length())]
        for leaf in range(num_runs, 2 * num_runs)
    ]
    losers = [None] * num_runs
    loser_codes = [0] * num_runs

    def sift_up(cursor: int, path: list[int]) -> int:
        """Sift a string up the tree and return the winner. During initialization, stop at the first empty node."""
        code = codes[cursor]
        for node in path:
            other_code = loser_codes[node]
            if other_code < code:
                losers[node], loser_codes[node], cursor, code = (
                    cursor,
                    code,
                    losers[node],
                    other_code,
                )
                if cursor is None:
                    break
            elif other_code == code:
                own_pos, other_pos = cursor + 1, losers[node] + 1
                while (own_code := codes[own_pos]) == (other_code := codes[other_pos]):
                    own_pos, other_pos = own_pos + 1, other_pos + 1
                if other_code < own_code:
                    cursor = losers[node]
                    other_pos = own_pos
                    other_code = own_code
                losers[node], loser_codes[node] = other_pos, other_code
        return cursor

    for head, path in zip(
        np.where(
            run_sizes > 0, np.asarray(bounds[:-1]) * num_words, sentinels
        ).tolist(),
        root_paths,
    ):
        winner = sift_up(head, path)
    merged = array("q")
    next_cursors = memoryview(next_cursors)
    run_ids = memoryview(np.repeat(np.arange(num_runs), run_sizes))
    for _ in range(num_strings):
        merged.append(winner)
        row = winner // num_words
        winner = sift_up(next_cursors[row], root_paths[run_ids[row]])

    order, word = np.divmod(np.asarray(merged, np.int64), num_words)
    differing_bits = np.frexp(
        (code_table[order, word] ^ code_table[np.roll(order, 1), word]).astype(float)
    )[1]
    merged_lcp = np.minimum(
        (word + 1) * _WORD_BYTES - (differing_bits + 7) // 8, strings.shape[1]
    )
    merged_lcp[:1] = 0
    return order, merged_lcp


def _compute_offset_value_codes(strings: np.ndarray, num_sentinels: int) -> np.ndarray:
    """Encode each word of each string so that codes sort by descending offset, then ascending value (Conner, 1977).

    A trailing word holds the row index to break ties between equal strings. The ``num_sentinels`` extra rows start with
    the largest codes.
    """
    num_strings = len(strings)
    num_words = -(-strings.shape[1] // _WORD_BYTES)
    codes = np.zeros((num_strings + num_sentinels, num_words + 1), "<u8")
    for byte in range(_WORD_BYTES):
        column = strings[:, byte::_WORD_BYTES]
        codes.view(np.uint8)[:num_strings, _WORD_BYTES - 1 - byte :: 8][
            :, : column.shape[1]
        ] = column
    codes[:, -1] = np.arange(len(codes))
    codes |= np.arange(num_words + 1, 0, -1, dtype=np.uint64) << 48
    codes[num_strings:, 0] = (_EXHAUSTED << 48) + np.arange(
        num_sentinels, dtype=np.uint64
    )
    return codes
