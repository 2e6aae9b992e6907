"""Compression-based quality scoring: good text compresses better with a dictionary of good text.

Each text is compressed both raw and as its word shape, which maps all letters of the same case
to one character. The shape captures layout and punctuation, so languages missing from the
training examples are scored fairly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sunledger.llm.labelled import PlattCalibrator, sample_labelled_examples, sigmoid
from sunledger.sources.workspace import materialized

DICTIONARY_BYTES = 64 << 10

_COMPRESSION_LEVEL = 3
# Compress in blocks so that back-references within a long text do not outweigh the dictionary.
_BLOCK_BYTES = 2048
# The size difference is noisy for short texts, so add this to the denominator to shrink it to zero.
_SMOOTHING_BYTES = 128

# In a word shape, each non-ASCII character maps to a single lowercase letter.
_UTF8_FIRST_BYTES = bytes(range(0xC0, 0x100))
_UTF8_FURTHER_BYTES = bytes(range(0x80, 0xC0))
_SHAPE_TABLE = bytes.maketrans(
    (digits + ascii_uppercase + ascii_lowercase).encode() + _UTF8_FIRST_BYTES,
    b"0" * 10 + b"A" * 26 + b"a" * (26 + len(_UTF8_FIRST_BYTES)),
)

# One (bad, good) pair of Zstandard dictionaries for the raw text and one for its word shape.
Dictionaries = Sequence[tuple[bytes, bytes]]


@dataclass(frozen=True)
class CompressionScorer:
    """Compression dictionaries and a calibrator that maps size differences to log odds."""

    dictionaries: Dictionaries
    calibration: PlattCalibrator

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        return self.calibration.log_odds(_compute_features(texts, self.dictionaries))


@dataclass(frozen=True)
class QualityModel:
    """Ensemble of scorers whose log odds are averaged."""

    scorers: Sequence[CompressionScorer]
    n_examples: int


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 16_384
) -> QualityModel:
    """Fit a model on at most `max_examples` documents with a `label` of 1 (good) or 0 (bad).

    Uses two-fold cross-fitting: each scorer trains its dictionaries on one fold and is calibrated
    on the other, because a dictionary compresses its own training data unrealistically well.
    With no examples, every text scores 0.5. With a single class, all texts get the same score,
    biased towards that class.
    """
    with materialized(
        sample_labelled_examples(docs, labels, max_examples)
    ) as examples_df:
        fold_id = F.pmod(F.xxhash64("text"), F.lit(2))
        folds = examples_df.filter(fold_id == 0), examples_df.filter(fold_id == 1)
        return QualityModel(
            [_fit_scorer(*folds), _fit_scorer(*folds[::-1])], examples_df.count()
        )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability, from 0 to 1, that the full text is good quality.

    The score depends only on the text, so duplicate rows score the same. Null is treated as
    empty. The shorter a text, the closer its score is to the baseline for short examples.
    Long texts are scored on the mean over all their blocks.
    """

    def score(texts: pa.Array) -> pa.Array:
        log_odds = [scorer.log_odds(texts) for scorer in model.scorers]
        return pa.array(sigmoid(np.mean(log_odds, axis=0)))

    return F.arrow_udf(score, "double")(F.coalesce(text.cast("string"), F.lit("")))


def _fit_scorer(train_df: DataFrame, calibration_df: DataFrame) -> CompressionScorer:
    bad_blocks, good_blocks = (
        _collect_blocks(train_df.filter(F.col("label") == label)) for label in (0, 1)
    )
    dictionaries = [
        (
            _train_dictionary(list(map(transform, bad_blocks))),
            _train_dictionary(list(map(transform, good_blocks))),
        )
        for transform in (bytes, _to_shape)
    ]
    features_df = calibration_df.mapInArrow(
        partial(_featurize_examples, dictionaries=dictionaries),
        "label int, on_text double, on_shape double, shortness double",
    )
    samples = np.array(sorted(features_df.collect())).reshape(
        -1, len(features_df.columns)
    )
    return CompressionScorer(
        dictionaries, PlattCalibrator.fit(samples[:, 1:], samples[:, 0])
    )


def _blocks(text: pa.Scalar) -> list[bytes]:
    data = text.as_buffer().to_pybytes()
    return [
        data[offset : offset + _BLOCK_BYTES]
        for offset in range(0, len(data), _BLOCK_BYTES)
    ]


def _collect_blocks(examples_df: DataFrame) -> list[bytes]:
    """Collect all blocks of the example texts, in an order independent of partitioning."""
    texts = examples_df.select("text").toArrow()["text"]
    return sorted(
        (block for text in texts for block in _blocks(text)), key=xxh3_64_intdigest
    )


def _to_shape(text: bytes) -> bytes:
    return text.translate(_SHAPE_TABLE, _UTF8_FURTHER_BYTES)


def _train_dictionary(blocks: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, or concatenate the blocks if there are too few to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(blocks)
    return dictionary.as_bytes()


def _compute_features(texts: pa.Array, dictionaries: Dictionaries) -> np.ndarray:
    """Compute the good dictionary's per-byte savings on each text and its shape, plus shortness."""
    compressors = [tuple(map(_create_compressor, pair)) for pair in dictionaries]
    features = np.empty((len(texts), 3))
    for row, text in enumerate(texts):
        blocks = _blocks(text)
        n_bytes = sum(map(len, blocks))
        bytes_saved = [
            sum(
                len(bad_compressor.compress(block))
                - len(good_compressor.compress(block))
                for block in input_blocks
            )
            for input_blocks, (bad_compressor, good_compressor) in zip(
                (blocks, map(_to_shape, blocks)), compressors
            )
        ]
        features[row] = np.array([*bytes_saved, _SMOOTHING_BYTES]) / (
            n_bytes + _SMOOTHING_BYTES
        )
    return features


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, compression_dict, write_dict_id=False
    )


def _featurize_examples(
    batches: Iterator[pa.RecordBatch], dictionaries: Dictionaries
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch["label"], *_compute_features(batch["text"], dictionaries).T]
        yield pa.record_batch(columns, ["label", "on_text", "on_shape", "shortness"])
