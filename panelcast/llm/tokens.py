"""Executor-side encoding of texts to token ids using a `tokenizers` definition."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelcast.llm.words import split_bytes, get_bytes_and_offsets

ID_TYPE = np.dtype("<u4")

# Words and their token ids are cached in two flat arrays, which use far less memory than a dict.
_MAX_REMEMBERED_BYTES = 2**24

# Tokenizer results contain much more than the ids, so limit how many are held in memory at once.
_CHUNKS_PER_CALL = 512

_PUNCTUATION = ".,;:!?"


class Encoder:
    """Caching tokenizer wrapper that returns identical ids but, where safe, encodes each distinct word only once.

    A byte-level tokenizer never merges across the whitespace before a word or the punctuation after it, so texts
    can be split at those boundaries. Other tokenizers receive whole texts.

    Only the definition is pickled. When broadcast, the encoder reuses its cache across tasks on the same worker.
    """

    def __init__(self, definition: str):
        # Each task has one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = _supports_word_splitting(
            self._tokenizer
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the final end offset."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = split_bytes(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(chunks.dictionary.view(pa.large_string())).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        # Frequent words tend to be cached early, so evict the newer half.
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > _MAX_REMEMBERED_BYTES
        ):
            self._known, self._known_ids = (
                array[: len(array) // 2] for array in (self._known, self._known_ids)
            )
        matches = pc.index_in(self._known, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(cache_misses)]
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        return self._known_ids.take(cache_indices)

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        """Encode uncached chunks. Words with leading whitespace are concatenated, since they can be split afterwards."""
        is_word = (
            pc.match_substring_regex(chunks, r"(?s)^[ \n].*[!-~À-ÿ]$").to_numpy(False)
            & self._by_word
        )
        word_rows = np.flatnonzero(is_word)
        other_rows = np.flatnonzero(~is_word)
        encoded = [self._known_ids[:0]]
        for rows, encode in (
            (word_rows, self._encode_joined),
            (other_rows, self._encode_each),
        ):
            starts = range(0, len(rows), _CHUNKS_PER_CALL)
            encoded += [
                encode(chunks.take(rows[start : start + _CHUNKS_PER_CALL]))
                for start in starts
            ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.append(word_rows, other_rows))
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        (ids,) = self._tokenize([data.tobytes().decode()])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return split_bytes(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in self._tokenize(chunks.to_pylist())],
            pa.large_binary(),
        )

    def _tokenize(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that are guaranteed token boundaries."""
    prev_byte, curr_byte, next_byte = (
        np.pad(data, 1)[shift : shift + len(data)] for shift in range(3)
    )
    # Lead byte 0xC3 covers the Latin-1 letters, plus the multiplication and division signs.
    ends_letter = _is_ascii_letter(curr_byte) | (prev_byte == 0xC3) & (
        curr_byte | 0x20 != 0xB7
    )
    ends_visible = ends_letter | (curr_byte > ord(" ")) & (curr_byte <= ord("~"))
    next_is_space, next_is_punct = (
        np.any([next_byte == ord(char) for char in chars], axis=0)
        for chars in (" \n", _PUNCTUATION)
    )
    is_boundary = np.append(
        False, ends_visible & next_is_space | ends_letter & next_is_punct
    )
    is_boundary[:-1] |= (curr_byte == ord(" ")) & _is_ascii_letter(next_byte)
    return is_boundary


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    has_safe_added_tokens = all(
        re.fullmatch(f"<((?![{_PUNCTUATION}])[!-~])+", token.content)
        and not (token.lstrip or token.rstrip)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_byte_level and has_safe_added_tokens and tokenizer.normalizer is None
