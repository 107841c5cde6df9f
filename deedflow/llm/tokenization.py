"""A common interface to pretrained tokenizers that can be serialized and sent to executors.

Both tokenizer types encode a text with one leading space, so that their tokens cover the same bytes.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deedflow.llm.words import to_list_array, counts_to_offsets

_SPACE_MARK = "▁"
_KNOWN_WORD_BYTES = 8 << 20
_WORDS_PER_CALL = 64
# Possible leading bytes of a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


class LoadedTokenizer(NamedTuple):
    """A tokenizer's encode function, the bytes of each token id, and whether it tokenizes words independently."""

    encode: Callable[[str], list[int]]
    token_bytes: list[bytes]
    reads_words: bool


class TokenizerFile(ABC):
    """A tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver reads the file; executors receive its content.
    """

    def __init__(self, name: str, folder: str | None = None) -> None:
        self._content = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        ).read_bytes()

    @abstractmethod
    def load(self) -> LoadedTokenizer:
        """Load the tokenizer. It adds no special tokens, and treats any in the input as ordinary text."""


class ByteLevelBpe(TokenizerFile):
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library."""

    def load(self) -> LoadedTokenizer:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        config = json.loads(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The vocabulary maps printable non-space bytes to themselves, and the rest to code points starting at 256.
        code_points = count(256)
        unicode_to_byte = {
            next(code_points): byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        }
        vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        pre_tokenizer = config["pre_tokenizer"] or {}

        def encode(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([f" {text}"], add_special_tokens=False)[
                0
            ].ids

        return LoadedTokenizer(
            encode,
            [
                (token or "").translate(unicode_to_byte).encode("latin-1", "replace")
                for token in vocab
            ],
            not config["normalizer"]
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True),
        )


class SentencePiece(TokenizerFile):
    """A ``sentencepiece`` model, which adds the leading space itself."""

    def load(self) -> LoadedTokenizer:
        model = SentencePieceProcessor(model_proto=self._content)
        pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in pieces
        ]
        preserves_spaces = model.normalize(" a  b ") == "  a  b ".replace(
            " ", _SPACE_MARK
        )
        has_multiword_tokens = any(re.search(rb"[^ ] ", token) for token in token_bytes)
        return LoadedTokenizer(
            model.encode, token_bytes, preserves_spaces and not has_multiword_tokens
        )


class TokenBatch(NamedTuple):
    """The concatenated token ids of a block of texts, and the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask, over each byte plus the end, of word starts: single spaces followed by non-whitespace."""
    is_start = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    is_start[1:-2] = ~is_space[:-2] & is_space[1:-1] & ~_MAY_BEGIN_SPACE[data[2:]]
    return is_start


def _binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) binary array."""
    bounds = counts_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class _WordEncoder:
    """Applies one tokenizer to arrays of words that include their leading space."""

    def __init__(self, tokenizer: LoadedTokenizer) -> None:
        self.reads_words = tokenizer.reads_words
        self._encode = tokenizer.encode
        self._token_bytes = pa.array(tokenizer.token_bytes, pa.binary())
        self._lengths = pc.binary_length(self._token_bytes).to_numpy()

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Return whether each list of ``ids`` decodes to exactly its text."""
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._token_bytes.take(ids.values)),
            b"",
        )
        return pc.equal(decoded, texts).to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Call overhead exceeds the cost of encoding a word, so words that could be adjacent in a text are batched into
        one call and the ids are split by byte length. Batches that do not round-trip are re-encoded word by word.
        """
        data, bounds = _binary_buffers(words)
        is_batch_start = ~(_word_start_mask(data)[bounds] & self.reads_words) | (
            np.arange(len(bounds)) % _WORDS_PER_CALL == 0
        )
        ids, is_lossless = self._encode_each(
            _to_binary_array(data, bounds[is_batch_start])
        )
        if not is_lossless.all():
            is_batch_start[:-1] |= np.repeat(
                ~is_lossless, np.diff(np.flatnonzero(is_batch_start))
            )
            ids, _ = self._encode_each(_to_binary_array(data, bounds[is_batch_start]))
        byte_offsets = counts_to_offsets(self._lengths[ids.values.to_numpy()])
        batch_idx = np.cumsum(is_batch_start) - 1
        batch_first_token = ids.offsets.to_numpy()[batch_idx]
        word_first_token = np.searchsorted(
            byte_offsets,
            byte_offsets[batch_first_token]
            + bounds
            - bounds[is_batch_start][batch_idx],
        )
        return to_list_array(
            ids.values,
            np.diff(np.where(is_batch_start, batch_first_token, word_first_token)),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        ids = (
            self._encode(text[1:].decode(errors="replace"))
            for text in texts.to_pylist()
        )
        ids = pa.array(ids, pa.list_(pa.int32()))
        return ids, self.spells(ids, texts)


class BlockEncoder:
    """Encodes blocks of texts with several tokenizers.

    A tokenizer that handles words independently gives a word the same tokens in any context. Texts are therefore
    split into words and only those missing from a cache of recent words are encoded, which is several times less work.
    """

    def __init__(self, files: Sequence[TokenizerFile]) -> None:
        self._models = [_WordEncoder(file.load()) for file in files]
        self._forget()

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Return each tokenizer's tokens. A text gets none if it is null, empty, or fails any round trip."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixed_texts = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
        )
        words, word_offsets = self._words(prefixed_texts)
        cache_idx = self._numbers(words.dictionary)[words.indices.to_numpy()]
        encoded, is_lossless = [], np.ones(len(texts), bool)
        for cached_ids, encoder in zip(self._known_ids, self._models):
            ids_by_word = cached_ids.take(cache_idx)
            tokens = TokenBatch(
                ids_by_word.values.to_numpy(),
                np.diff(ids_by_word.offsets.to_numpy()[word_offsets]),
            )
            is_lossless &= encoder.spells(to_list_array(*tokens), prefixed_texts)
            encoded.append(tokens)
        return [
            TokenBatch(ids[np.repeat(is_lossless, counts)], counts * is_lossless)
            for ids, counts in encoded
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words if every tokenizer allows it. Return the words and each text's first word index."""
        data, bounds = _binary_buffers(texts)
        is_boundary = _word_start_mask(data) & all(
            encoder.reads_words for encoder in self._models
        )
        is_boundary[bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return _to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, bounds
        )

    def _numbers(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if self._known.nbytes > _KNOWN_WORD_BYTES:
            self._forget()
        input_idx = pc.index_in(self._known, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = np.flatnonzero(
            input_idx.is_valid()
        )
        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(new_words))
        self._known = pa.concat_arrays([self._known, new_words])
        for i, encoder in enumerate(self._models):
            self._known_ids[i] = pa.concat_arrays(
                [self._known_ids[i], encoder.encode(new_words)]
            )
        return cache_idx

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids = [pa.array([], pa.list_(pa.int32())) for _ in self._models]
