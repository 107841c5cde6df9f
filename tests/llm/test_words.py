"""Test vectorized word splitting and hashing against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.minhash import MinHash, symmetric_difference_lower_bound
from deedflow.llm.words import RabinKarp, WordSpans, iter_text_blocks
from tests.llm.support import generate_text, shingle_set, split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n ", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_on_sliced_array(texts):
    words = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    actual = words.strings(np.arange(words.counts.sum())).to_pylist()
    assert actual == [word for text in texts for word in split_words(text)]


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    words = WordSpans(pa.array(texts, pa.string()))
    _, starts, stops = words.windows(width, keep_short=True)
    reference_words = [word for text in texts for word in split_words(text)]
    windows = [tuple(reference_words[start:stop]) for start, stop in zip(starts, stops)]
    hashes = RabinKarp(words.hashes()).of(starts, stops).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(WordSpans(pa.array([" ".join(variants)])).hashes())) == 100


def test_blocks_cover_every_text_once():
    texts = pa.array(["a" * 500, None, "b" * 5_000, "", "c"] * 5)
    blocks = list(iter_text_blocks(texts, 1_000))
    assert (
        len(blocks) > 1
        and pa.concat_arrays([texts[block] for block in blocks]) == texts
    )


def test_parity_bitmaps_give_close_lower_bound_on_symmetric_difference():
    words = generate_text(0, 400).split()
    texts = [
        " ".join(words[start : start + length])
        for start in (0, 9, 40)
        for length in (160, 170, 180, 350)
    ]
    _, sketches = MinHash().sketches(pa.array(texts))
    left, right = np.triu_indices(len(texts))
    shingle_sets = [shingle_set(text, 5) for text in texts]
    exact = np.array(
        [len(shingle_sets[i] ^ shingle_sets[j]) for i, j in zip(left, right)]
    )
    lower_bound = symmetric_difference_lower_bound(sketches["parity"], left, right)
    assert (lower_bound <= exact).all() and (
        lower_bound[exact < 60] >= 0.7 * exact[exact < 60]
    ).all()
