"""Toxicity scoring on deobfuscated text (leetspeak, spacing and repetition removed).

There is no built-in word list. Cues are learned: they are the words and stems (word prefixes) of
the deobfuscated text that are significantly overrepresented in toxic examples. Cue density is
scored over the whole text and over its densest passage. The higher score is used, so padding
with clean text cannot hide toxic content.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm import batches as arrays
from sunledger.llm.corpus import select_texts
from sunledger.llm.deobfuscation import CHUNK_BYTES, LatticeDecoder, fit_character_model
from sunledger.llm.labelled import PlattCalibrator, sample_labelled_examples, sigmoid
from sunledger.sources.workspace import scoped_materializer

_STEM_LENGTHS = range(3, 9)
# An example gives a cue one vote per distinct matching word, up to this cap.
_MAX_VOTES = 3
_MIN_PRECISION = 0.7
# Added to the word count to shrink density towards zero, so short texts need enough evidence.
_SMOOTHING_WORDS = 20
_PASSAGE_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Character model, per-cue precision, and one calibrator per `_compute_cue_densities` output."""

    character_costs: np.ndarray
    cues: dict[str, float]
    calibrations: Sequence[PlattCalibrator]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents with a `label` of 1 (toxic) or 0.

    The character model is unsupervised and is fitted on all documents. Every significant cue in
    the examples is kept. With no examples, every text scores 0.5; with examples of only one
    class, every text gets the same score, on that class's side of 0.5.
    """
    costs = fit_character_model(docs)
    with scoped_materializer() as materialize:
        sample = sample_labelled_examples(docs, labels, max_examples)
        examples = materialize(
            sample.mapInArrow(partial(_deobfuscate_batches, costs=costs), sample.schema)
        )
        votes = examples.mapInArrow(
            _count_cue_votes, "cue string, toxic double, votes double"
        )
        cue_totals = votes.groupBy("cue").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "votes"))
        )
        cues = _select_significant_cues(materialize(cue_totals))
        features = examples.mapInArrow(
            partial(_featurize_examples, cues=cues),
            "label int, whole double, passage double",
        )
        labels, *densities = np.array(sorted(features.collect())).reshape(-1, 3).T
    calibrators = [
        PlattCalibrator.fit(density[:, None], labels) for density in densities
    ]
    return ToxicityModel(costs, cues, calibrators)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, deobfuscated text (`restored`) and toxicity probability (`score`).

    The full text is decoded regardless of length and is the only input to the score, so duplicate
    rows get the same score and ids may be null. Null and empty texts score the same as any text
    without cues. Empty input returns no rows.
    """
    schema = "doc_id long, restored string, score double"
    return select_texts(docs).mapInArrow(partial(_score_batches, model=model), schema)


def _select_significant_cues(cue_totals: DataFrame) -> dict[str, float]:
    """Return high-precision cues that pass a likelihood-ratio test corrected for multiple testing.

    A stem must also equal a whole-word cue, be extended by several cues, or remain significant
    after subtracting its extension's votes. Otherwise a toxic word's prefix would flag benign words.
    """
    n_cues, base_rate = cue_totals.agg(
        F.count("*"), F.sum("toxic") / F.sum("votes")
    ).first()
    if not n_cues or not 0 < base_rate < 1:
        return {}
    toxic, votes = F.col("toxic"), F.col("votes")
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(F.try_divide(observed, votes * expected_rate)))
        for observed, expected_rate in (
            (toxic, base_rate),
            (votes - toxic, 1 - base_rate),
        )
    )
    precision = F.try_divide(toxic + base_rate, votes + 1)
    # The stems of a word are highly correlated, so they count as a single test.
    threshold = math.log(n_cues / len(_STEM_LENGTHS))
    is_significant = (
        (votes > 0)
        & (log_likelihood_ratio >= threshold)
        & (precision > max(base_rate, _MIN_PRECISION))
    )

    candidates = cue_totals.filter(is_significant).withColumn("precision", precision)
    stem_adjustments = candidates.select(
        F.left("cue", F.least(F.length("cue") - 1, F.lit(_STEM_LENGTHS[-1]))).alias(
            "cue"
        ),
        (-toxic).alias("toxic"),
        (-votes).alias("votes"),
        F.col("cue").endswith(" ").alias("spells_word"),
    )
    combined = candidates.unionByName(stem_adjustments, allowMissingColumns=True)
    residuals = combined.groupBy("cue").agg(
        F.count("spells_word").alias("extensions"),
        *(F.sum(name).alias(name) for name in ("toxic", "votes")),
        *(F.max(name).alias(name) for name in ("precision", "spells_word")),
    )
    is_supported = F.col("spells_word") | (F.col("extensions") > 1) | is_significant
    selected = residuals.filter(F.isnotnull("precision") & is_supported)
    return dict(selected.select("cue", "precision").collect())


def _deobfuscate_batches(
    batches: arrays.Batches, costs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    decoder = LatticeDecoder(costs)
    for chunk in arrays.split_batches(batches, "text", CHUNK_BYTES):
        text_index = chunk.schema.get_field_index("text")
        yield chunk.set_column(text_index, "text", decoder.restore(chunk["text"]))


def _extract_cues(words: pa.Array) -> list[pa.Array]:
    """Return each word's stems (null if it is too short) and the whole word plus a trailing space."""
    lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.if_else(lengths >= length, pc.utf8_slice_codeunits(words, 0, length), None)
        for length in _STEM_LENGTHS
    ]
    return [*stems, pc.binary_join_element_wise(words, "", " ")]


def _count_cue_votes(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, "text", CHUNK_BYTES):
        words, word_counts = arrays.split_words(chunk["text"])
        words = words.dictionary_encode()
        n_rows = len(chunk)
        word_row_keys = words.indices.to_numpy() * np.int64(n_rows) + np.repeat(
            np.arange(n_rows), word_counts
        )
        word_row_keys.sort()
        word_ids, word_rows = np.divmod(
            word_row_keys[arrays.run_start_mask(word_row_keys)], n_rows
        )
        for cues in _extract_cues(words.dictionary):
            cues = cues.dictionary_encode(null_encoding="encode")
            cue_row_keys = (
                cues.indices.to_numpy()[word_ids] * np.int64(n_rows) + word_rows
            )
            cue_row_keys, n_words = np.unique(cue_row_keys, return_counts=True)
            cue_ids, cue_rows = np.divmod(cue_row_keys, n_rows)
            votes = np.minimum(n_words, float(_MAX_VOTES))
            vote_counts = {
                "cue": cues.dictionary,
                "toxic": np.bincount(
                    cue_ids, votes * chunk["label"].to_numpy()[cue_rows]
                ).astype(float),
                "votes": np.bincount(cue_ids, votes).astype(float),
            }
            yield pa.record_batch(vote_counts).drop_null()


def _compute_cue_densities(texts: pa.Array, cues: dict[str, float]) -> list[np.ndarray]:
    """Return the cue density of each whole text and of its densest passage.

    Each word is weighted by the highest precision among its cues. Taking the fourth root makes
    the first few matches count far more than additional ones.
    """
    words, word_counts = arrays.split_words(texts)
    words = words.dictionary_encode()
    vocabulary = pa.array(list(cues), pa.string())
    precisions = np.array([*cues.values(), 0.0])
    cue_ids = [
        pc.index_in(word_cues, vocabulary).fill_null(-1).to_numpy()
        for word_cues in _extract_cues(words.dictionary)
    ]
    weights = precisions[np.array(cue_ids)].max(axis=0)[words.indices.to_numpy()]
    match_indices = np.flatnonzero(weights)
    rows = (
        arrays.lengths_to_offsets(word_counts).searchsorted(match_indices, "right") - 1
    )
    positions = match_indices + rows * _PASSAGE_WORDS
    # Fixed-point sums (in millionths) are exact, so a score does not depend on preceding texts.
    prefix_sums = arrays.lengths_to_offsets(
        np.rint(weights[match_indices] * 1e6).astype(np.int64)
    )
    max_passage_sums = np.zeros(len(texts))
    np.maximum.at(
        max_passage_sums,
        rows,
        prefix_sums[positions.searchsorted(positions + _PASSAGE_WORDS)]
        - prefix_sums[:-1],
    )
    text_stats = np.bincount(rows, np.diff(prefix_sums), len(texts)), word_counts
    passage_stats = max_passage_sums, np.minimum(word_counts, _PASSAGE_WORDS)
    return [
        (total / 1e6 / (n_words + _SMOOTHING_WORDS)) ** 0.25
        for total, n_words in (text_stats, passage_stats)
    ]


def _featurize_examples(
    batches: arrays.Batches, cues: dict[str, float]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, "text", CHUNK_BYTES):
        columns = [chunk["label"], *_compute_cue_densities(chunk["text"], cues)]
        yield pa.record_batch(columns, ["label", "whole", "passage"])


def _score_batches(
    batches: arrays.Batches, model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for chunk in _deobfuscate_batches(batches, model.character_costs):
        pairs = zip(
            model.calibrations, _compute_cue_densities(chunk["text"], model.cues)
        )
        scores = sigmoid(
            np.maximum(
                *(
                    calibrator.log_odds(density[:, None])
                    for calibrator, density in pairs
                )
            )
        )
        yield pa.record_batch([*chunk.columns, scores], ["doc_id", "restored", "score"])
