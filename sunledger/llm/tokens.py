"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sunledger.llm import batches as arrays

_MAX_CACHE_BYTES = 16 << 20
# Words the byte-level pre-tokenizer never splits: an optional space, then Latin or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# Added tokens of this form cannot contain a split point or occur inside a plain word.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[^\s,.]*>")
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


class CachingWordEncoder:
    """Tokenizer wrapper that produces the same token ids but caches them per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._by_word = _is_byte_level(tokenizer)
        self._forget()

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all strings and each string's offsets into them."""
        data, offsets = arrays.flatten_bytes(strings)
        is_split = (
            _find_safe_split_points(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, arrays.binary_array(data, split_points)]
        ).dictionary_encode()
        self._words = words.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(self._words[n_cached:])]
        )
        encoded = self._ids.take(words.indices[n_cached:])
        token_offsets = encoded.offsets.to_numpy()[split_points.searchsorted(offsets)]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Plain words need only the BPE merges, at a quarter of the full cost."""
        words = words.cast(pa.string())
        matches = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain = (matches & self._by_word).tolist()
        ids = []
        offsets = [0]
        apply_bpe = self._tokenizer.model.tokenize
        for index, byte_level_word in enumerate(_to_byte_level_strings(words)):
            if is_plain[index]:
                ids += [token.id for token in apply_bpe(byte_level_word)]
            else:
                ids += self._tokenizer.encode(
                    words[index].as_py(), add_special_tokens=False
                ).ids
            offsets.append(len(ids))
        return arrays.list_array(np.array(ids, np.uint32), np.array(offsets))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where byte-level BPE always splits, regardless of context.

    Whitespace never merges with a preceding visible character, a comma or period never merges
    with a preceding letter, and a single newline never merges with a following letter.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    ends_visible_char = (data > ord(" ")) & (data <= ord("~"))
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range with no whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_newline = data == ord("\n")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ends_visible_char[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_split[1:-1] |= is_split[:-2] & is_newline[:-1] & is_letter[1:]
    is_split[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    return is_split


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    data, offsets = arrays.flatten_bytes(words)
    alphabet = np.array(
        [_BYTE_TO_UNICODE.get(byte, byte) for byte in range(256)], "<u2"
    )
    text = alphabet[data].tobytes().decode("utf-16-le")
    bounds = offsets.tolist()
    return [text[start:end] for start, end in zip(bounds, bounds[1:])]
