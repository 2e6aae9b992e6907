"""Deobfuscation of leetspeak, spaced-out letters and repetition with a noisy channel model.

A character language model describes the original text. The channel substitutes look-alike
characters, inserts separators and repeats letters. The Viterbi algorithm finds the most likely
original text in the lattice of candidate decodings.
All costs are negative log probabilities (natural log).
"""

import re
from collections.abc import Iterator
from operator import itemgetter
from string import ascii_lowercase
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm import batches as arrays
from sunledger.llm.corpus import select_texts

# Maps each digit or symbol to the letters it commonly replaces.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Maps lowercase Cyrillic and Greek letters to the Latin letters they resemble in either case.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "ԁ": "d",
    "α": "a",
    "β": "b",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "ν": "nv",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
}
CHUNK_BYTES = 2 << 20

_SUBSTITUTION_COST = 1.5
_SEPARATOR_COST = 1.0
_STRAY_LEET_CHAR_COST = 4.0
_FIRST_REPEAT_COST = 3.0
_EXTRA_REPEAT_COST = 0.3
_INSERTED_SPACE_COST = 7.0
_MASK_CANDIDATES = [(letter, _SUBSTITUTION_COST) for letter in ascii_lowercase]

# The alphabet is the word boundary, a-z, and five hash buckets for all other letters.
_ALPHABET_SIZE = 32
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)

_WORD_PADDING = " " * (_NGRAM_ORDER - 1)
_PUNCTUATION = ".,;:?\"')"
_MIN_SPACED_LETTERS = 3
_WORD_CACHE_SIZE = 200_000
_DOUBLE_LETTER_PATTERN = "|".join(letter * 2 for letter in ascii_lowercase)
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_HOMOGLYPH_CHARS = "".join(HOMOGLYPHS)
_AMBIGUOUS_CHAR_PATTERN = re.compile(rf"[\W\d_{_HOMOGLYPH_CHARS}]|(?<=([a-z]))\1")
# Circled, full-width and mathematical letters.
_STYLED_CHAR_PATTERN = "[\u24b6-\u24e9\uff01-\uff5e\U0001d400-\U0001d7ff]"
# One or two asterisks inside a word, each of which may mask any letter.
_MASK_PATTERN = re.compile(r"(?<=\w)\*{1,2}(?=\w)")


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on the unobfuscated words in `docs`.

    Returns the cost of each symbol given the previous three, using Witten-Bell interpolation.
    Costs are uniform if there is no training text.
    """
    counts_df = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_ngrams, "gram long, n double")
    )
    totals = counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _ALPHABET_SIZE)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        n_successors = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + n_successors * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_successors
        )
    return -np.log(probs).astype(np.float32).ravel()


class LatticeDecoder:
    """Viterbi decoder that deobfuscates text using the costs from `fit_character_model`."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._decoded: dict[str, str] = {}
        # Beam width. The best path can follow any other path and reach the same state for at most
        # this extra cost, so pruning paths that are further behind never changes the result.
        self._hopeless = _NGRAM_ORDER * float(costs.max())

    def restore(self, strings: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text as lowercase, space-separated words."""
        tokens, token_ids, bounds = _join_spaced_letters(*_tokenize(strings))
        # Other tokens have either a single lattice path or no a-z letter to use as context.
        is_ambiguous = pc.and_(
            _matches_regex(
                tokens, rf"[\PL{_HOMOGLYPH_CHARS}]|{_DOUBLE_LETTER_PATTERN}"
            ),
            _matches_regex(tokens, "[a-z]"),
        )
        if len(self._decoded) > _WORD_CACHE_SIZE:
            self._decoded.clear()
        ambiguous_tokens = (
            tokens.filter(is_ambiguous).to_numpy(zero_copy_only=False).tolist()
        )
        self._decoded.update(
            (token, self.decode(token))
            for token in ambiguous_tokens
            if token not in self._decoded
        )
        decoded = pa.array(
            [self._decoded[token] for token in ambiguous_tokens], pa.string()
        )
        words = pc.replace_with_mask(tokens, is_ambiguous, decoded)
        # Prefix each word with a space unless it starts a text or continues the previous word.
        omit_space = self._inserted_spaces(words, token_ids)
        omit_space[bounds] = True
        word_variants = pa.concat_arrays(
            [pc.binary_join_element_wise("", words, " "), words]
        )
        output_words = word_variants.take(token_ids + omit_space[:-1] * len(words))
        return pc.binary_join(arrays.list_array(output_words, bounds), "")

    def _inserted_spaces(self, words: pa.Array, token_ids: np.ndarray) -> np.ndarray:
        """Flag spaces that cost less as an insertion within a word than as a word boundary.

        Returns one flag for the space before each token, plus one for the end of the sequence.
        A space's boundary arc and insertion arc converge on the same state after three letters,
        so all spaces are resolved in one vectorized pass, each from its two adjacent words.
        """
        costs = np.asarray(self._costs)
        context_size = _NGRAM_ORDER - 1
        symbols = _encode_words(words)
        lengths = pc.utf8_length(words).to_numpy()
        starts = arrays.lengths_to_offsets(lengths + context_size)[:-1] + context_size
        end_states = np.zeros(len(words), np.int32)
        prefix_symbols = []
        prefix_masks = [np.ones(len(words), bool)]
        in_last_word = np.ones(len(words), bool)
        for step in range(context_size):
            suffix_symbol = symbols[starts + lengths - 1 - step]
            in_last_word &= suffix_symbol > 0
            end_states += suffix_symbol * in_last_word * _ALPHABET_SIZE**step
            prefix_symbols.append(symbols[starts + step])
            prefix_masks.append(prefix_masks[-1] & (prefix_symbols[-1] > 0))

        def compute_prefix_cost(state: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
            total = np.zeros(len(word_ids), np.float32)
            for symbol, mask in zip(prefix_symbols, prefix_masks):
                state = state % _NUM_CONTEXTS * _ALPHABET_SIZE + symbol[word_ids]
                total += costs[state] * mask[word_ids]
            return total

        end_costs = np.where(
            end_states > 0, costs[end_states * _ALPHABET_SIZE], -np.inf
        )
        start_costs = compute_prefix_cost(
            np.zeros_like(end_states), np.arange(len(words))
        )
        left, right = token_ids[:-1], token_ids[1:]
        margin = (
            end_costs[left]
            + np.where(prefix_masks[1], start_costs, -np.inf)[right]
            - _INSERTED_SPACE_COST
        )
        candidates = np.flatnonzero(margin > 0)
        is_inserted = np.zeros(len(token_ids) + 1, bool)
        is_inserted[candidates + 1] = (
            compute_prefix_cost(end_states[left[candidates]], right[candidates])
            < margin[candidates]
        )
        return is_inserted

    def decode(self, token: str) -> str:
        """Return the lowest-cost decoding of a token. Each state encodes the last three symbols."""
        first_ambiguous = _AMBIGUOUS_CHAR_PATTERN.search(token)
        if not first_ambiguous:
            return token
        start, state, costs = first_ambiguous.start(), 0, self._costs
        for letter in token[max(0, start - _NGRAM_ORDER) : start]:
            state = (state * _ALPHABET_SIZE + _encode_letter(letter)) % _NUM_CONTEXTS
        # Store the decoded prefix as a linked list of (previous, text) pairs to avoid copying.
        paths = {state: (0.0, (None, token[:start]))}
        masked_positions = {
            pos
            for match in _MASK_PATTERN.finditer(token)
            for pos in range(*match.span())
        }
        for pos in range(start, len(token)):
            char = token[pos]
            is_repeat = token.endswith(char, 0, pos)
            repeat_cost = (
                _EXTRA_REPEAT_COST
                if token.endswith(char * 2, 0, pos)
                else _FIRST_REPEAT_COST
            )
            candidates = (
                _MASK_CANDIDATES
                if pos in masked_positions
                else _candidate_letters(char)
            )
            noise_cost = (
                _STRAY_LEET_CHAR_COST if char in LEET_SUBSTITUTIONS else _SEPARATOR_COST
            )
            noise_cost = _EXTRA_REPEAT_COST if is_repeat else noise_cost
            arcs = []
            for state, (cost, backpointer) in paths.items():
                for letter, substitution_cost in candidates:
                    ngram = state * _ALPHABET_SIZE + _encode_letter(letter)
                    arcs.append(
                        (
                            cost + substitution_cost + costs[ngram],
                            ngram % _NUM_CONTEXTS,
                            (backpointer, letter),
                        )
                    )
                    if ngram % _ALPHABET_SIZE == state % _ALPHABET_SIZE and (
                        is_repeat or letter <= "z"
                    ):
                        arcs.append(
                            (cost + substitution_cost + repeat_cost, state, backpointer)
                        )
                if not char.isalpha():
                    arcs.append((cost + noise_cost, state, backpointer))
                    if state:
                        arcs.append(
                            (
                                cost + noise_cost + costs[state * _ALPHABET_SIZE],
                                0,
                                (backpointer, " "),
                            )
                        )
            paths = _best_path_per_state(arcs, self._hopeless)
        _, backpointer = min(
            (
                (cost + (costs[state * _ALPHABET_SIZE] if state else 0), backpointer)
                for state, (cost, backpointer) in paths.items()
            ),
            key=itemgetter(0),
        )
        parts = []
        while backpointer:
            backpointer, letters = backpointer
            parts.append(letters)
        return "".join(reversed(parts)).rstrip()


def _candidate_letters(char: str) -> list[tuple[str, float]]:
    """Return a (letter, substitution cost) pair for each letter that `char` may represent."""
    substitutes = LEET_SUBSTITUTIONS.get(char) or HOMOGLYPHS.get(char, "")
    return [(char, 0.0)] * char.isalpha() + [
        (letter, _SUBSTITUTION_COST) for letter in substitutes
    ]


def _best_path_per_state(arcs: list[tuple], beam_width: float) -> dict[int, tuple]:
    arcs.sort(key=itemgetter(0))
    paths, max_cost = {}, arcs[0][0] + beam_width
    for cost, state, backpointer in arcs:
        if cost <= max_cost and state not in paths:
            paths[state] = cost, backpointer
    return paths


def _encode_letter(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 5


def _encode_words(words: pa.Array) -> np.ndarray:
    """Encode words as one symbol array, with padding around each. Non-letters become boundaries."""
    padded_text = _WORD_PADDING.join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.int32)
    letters = [
        code_point
        for code_point in np.flatnonzero(np.bincount(code_points))
        if chr(code_point).isalpha()
    ]
    symbol_lookup = np.zeros(code_points.max() + 1, np.int32)
    symbol_lookup[letters] = [_encode_letter(chr(code_point)) for code_point in letters]
    return symbol_lookup[code_points]


def _matches_regex(strings: pa.Array, pattern: str) -> pa.Array:
    return pc.match_substring_regex(strings, pattern)


def _tokenize(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token vocabulary, the concatenated token IDs of all texts, and per-text offsets."""
    words, counts = arrays.split_words(pc.utf8_lower(strings.cast(pa.string())))
    tokens = pc.ascii_trim(words, _PUNCTUATION).dictionary_encode()
    return (
        _normalize_styled_letters(tokens.dictionary),
        tokens.indices.to_numpy(),
        arrays.lengths_to_offsets(counts),
    )


def _normalize_styled_letters(tokens: pa.Array) -> pa.Array:
    """NFKC-normalize tokens with styled letters, which are unambiguous and need no lattice arcs."""
    is_styled = _matches_regex(tokens, _STYLED_CHAR_PATTERN)
    normalized = [
        normalize("NFKC", token).lower()
        for token in tokens.filter(is_styled).to_pylist()
    ]
    return pc.replace_with_mask(tokens, is_styled, pa.array(normalized, pa.string()))


def _join_spaced_letters(
    tokens: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each run of single-character tokens into one, so the lattice includes its spaces."""
    is_single_char = _matches_regex(tokens, "^.!*$").to_numpy(zero_copy_only=False)[
        token_ids
    ]
    is_continuation = np.append(is_single_char, False) & np.append(
        False, is_single_char
    )
    is_continuation[bounds] = False
    starts = np.flatnonzero(~is_continuation)
    lengths = np.diff(starts)
    starts = starts[:-1][lengths >= _MIN_SPACED_LETTERS]
    lengths = lengths[lengths >= _MIN_SPACED_LETTERS]
    letters = tokens.take(token_ids[arrays.concat_ranges(starts, lengths)])
    runs = pc.binary_join(
        arrays.list_array(letters, arrays.lengths_to_offsets(lengths)), " "
    )
    merged_ids = token_ids.copy()
    merged_ids[starts] = len(tokens) + np.arange(len(runs))
    dropped_positions = arrays.concat_ranges(starts + 1, lengths - 1)
    bounds = bounds - dropped_positions.searchsorted(bounds)
    return (
        pa.concat_arrays([tokens, runs]),
        np.delete(merged_ids, dropped_positions),
        bounds,
    )


def _count_ngrams(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _ALPHABET_SIZE)
    for chunk in arrays.split_batches(batches, "text", CHUNK_BYTES):
        tokens, token_ids, _ = _tokenize(chunk["text"])
        is_clean = ~_matches_regex(
            tokens, rf"^$|\PL|{_TRIPLE_LETTER_PATTERN}"
        ).to_numpy(zero_copy_only=False)
        words = tokens.filter(is_clean)
        symbols = _encode_words(words)
        ngrams = np.zeros(len(symbols) - len(_WORD_PADDING), np.int32)
        for offset in range(_NGRAM_ORDER):
            ngrams = ngrams * _ALPHABET_SIZE + symbols[offset : offset + len(ngrams)]
        word_counts = np.bincount(token_ids, minlength=len(tokens))[is_clean]
        weights = np.repeat(
            word_counts, pc.utf8_length(words).to_numpy() + len(_WORD_PADDING)
        )
        # Padding after the first boundary symbol only resets the context, so it is not counted.
        within_word = ngrams % _ALPHABET_SIZE**2 > 0
        counts += np.bincount(ngrams[within_word], weights[within_word], len(counts))
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ngrams, "n": counts[observed_ngrams]})
