"""Tests for the quality and toxicity classifiers. All spam, insults and obfuscations are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from sunledger.llm import jobs
from sunledger.llm.deobfuscation import LEET_SUBSTITUTIONS, LatticeDecoder
from sunledger.llm.labelled import sample_labelled_examples
from sunledger.llm.quality import fit_quality_model, quality_score
from sunledger.llm.toxicity import fit_toxicity_model, score_toxicity
from sunledger.sources.arrow import create_small_dataframe
from tests.llm.support import (
    class_accuracies,
    documents,
    random_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_tuples

CLASSIFIERS = {
    "quality": (jobs.quality_classifier, 4, 2),
    "toxic": (jobs.toxicity_classifier, 3, 1),
}
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup1d": "stupid",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiiid": "stupid",
    "IDIOT!!!": "idiot",
    "5 7 u p 1 d": "stupid",
    "w0rthle$$$$": "worthless",
    "i-d-i-0-0-0-t": "idiot",
    "s t u p i d i d i o t": "stupid idiot",
    "stu pid id iot": "stupid idiot",
    "w0rth l3ss": "worthless",
    "st*pid": "stupid",
    "id**t": "idiot",
    "ѕtuріd": "stupid",
    "ＩＤＩＯＴ": "idiot",
}


@pytest.fixture(scope="module")
def insult_model(spark):
    toxic = [
        f"{random_text(20, n)} idiot {random_text(9, -n)} stupid worthless"
        for n in range(1, 41)
    ]
    clean = [f"{random_text(30, n)} good letter" for n in range(100, 400)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    docs_df = documents(spark, enumerate(toxic + clean))
    return fit_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, "doc_id long, label int")
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_accuracy_meets_threshold(spark, fleet, name):
    job, n_folds, fold = CLASSIFIERS[name]
    predictions = job(spark, fleet).collect()
    for row in predictions:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == fold)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.7)
    assert min(class_accuracies(predictions, fleet, name)) >= 0.85


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_and_ids(
    spark, fleet, tmp_path, name
):
    job, n_folds, fold = CLASSIFIERS[name]
    rows = read_stored_rows(fleet, "documents", "doc_id", "text")
    edge_case_texts = [
        None,
        "",
        " ",
        "\0",
        "a " * 100_000,
        random_text(200_000, 1),
        rows[0][1],
    ]
    rows += [*zip(range(-7, 0), edge_case_texts), (None, rows[0][1]), rows[0]]
    labels = read_stored_rows(fleet, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        (
            doc_id,
            *(
                label ^ (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
                for label in doc_labels
            ),
        )
        for doc_id, *doc_labels in labels
    ]
    original_scores, flipped_scores = (
        collect_tuples(
            job(spark, write_corpus(folder, documents=rows, labels=label_rows)),
            "doc_id",
            "score",
        )
        for folder, label_rows in (
            (tmp_path / "first", labels),
            (tmp_path / "second", flipped_labels),
        )
    )
    assert original_scores == flipped_scores
    assert len(original_scores) == len(rows)
    scores = dict(original_scores)
    assert scores[-7] == scores[-6]
    assert scores[-1] == scores[None] == scores[rows[0][0]]
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.2), (1, 0.8, 1)]
)
def test_scores_are_nearly_constant_when_a_class_is_missing(
    spark, tmp_path, name, label, low, high
):
    rows = [(n, random_text(n, n)) for n in range(30)]
    folder = write_corpus(
        tmp_path, documents=rows, labels=[(n, label, label) for n in range(30)]
    )
    scores = [
        score
        for (score,) in collect_tuples(CLASSIFIERS[name][0](spark, folder), "score")
    ]
    assert low <= scores[0] <= scores[-1] <= min(high, scores[0] + 0.01)


def test_sample_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark, [*((n, f"text {n}") for n in range(50)), (None, "none"), (4, "z")]
    )
    invalid_labels = [(None, 1), (0, None), (1, 7), (2, 0), (2, 1), (99, 1)]
    labels_df = create_small_dataframe(
        spark, [*invalid_labels, (3, 1), (3, 1), (4, 0)], "doc_id long, label int"
    )
    assert collect_tuples(
        sample_labelled_examples(docs_df, labels_df, 9), "text", "label"
    ) == [("text 3", 1), ("z", 0)]
    assert (
        sample_labelled_examples(
            docs_df, docs_df.selectExpr("doc_id", "1 AS label"), 9
        ).count()
        == 9
    )


def test_decoder_restores_obfuscated_words_and_preserves_plain_words(insult_model):
    plain_cases = {"Good letter, 2024": "good letter 2024", "": "", "日本 é": "日本 é"}
    cases = (
        OBFUSCATED_WORDS
        | plain_cases
        | {
            f"kalo {text} mi": f"kalo {word} mi"
            for text, word in OBFUSCATED_WORDS.items()
        }
    )
    restored = LatticeDecoder(insult_model.character_costs).restore(
        pa.array(list(cases))
    )
    assert dict(zip(cases, restored.to_pylist())) == cases


def test_obfuscated_insults_score_as_toxic(spark, insult_model):
    toxic = [
        f"{random_text(15, 1)} {text} {random_text(15, 2)} {text} kalo {text}"
        for text in OBFUSCATED_WORDS
    ]
    clean = [f"{random_text(30, n)} g00d l e t t e r" for n in range(900, 910)]
    scored_df = score_toxicity(documents(spark, enumerate(toxic + clean)), insult_model)
    flagged_ids = [
        doc_id
        for doc_id, score in collect_tuples(scored_df, "doc_id", "score")
        if score >= 0.7
    ]
    assert flagged_ids == list(range(len(toxic)))


def test_flags_derived_insults_but_not_benign_words_with_shared_prefix(
    spark, insult_model
):
    phrases = ["idiom student worthy world", "idiots stupidity worthlessness"]
    docs_df = documents(
        spark, enumerate(f"{random_text(25, 7)} {phrase}" for phrase in phrases)
    )
    (_, benign_score), (_, derived_score) = collect_tuples(
        score_toxicity(docs_df, insult_model), "doc_id", "score"
    )
    assert benign_score < 0.1
    assert derived_score >= 0.7


def test_toxicity_score_is_not_diluted_by_clean_text(spark, insult_model):
    texts = [
        f"{random_text(n, 1)} you stupid worthless idiot {random_text(n, 2)}"
        for n in (200, 20_000)
    ]
    scores = collect_tuples(
        score_toxicity(documents(spark, enumerate(texts)), insult_model), "score"
    )
    assert scores[0] == scores[1] >= (0.7,)


def enumerate_lattice_paths(token, costs, text="", cost=0.0, position=0):
    """Yield the cost and decoded text of every path through a token's lattice."""

    def ngram_cost(symbol):
        ngram = (text.rpartition(" ")[2][-3:] + symbol).replace(" ", "`")
        return float(
            costs[sum((ord(c) - 96) * 32**n for n, c in enumerate(reversed(ngram)))]
        )

    word_end_cost = ngram_cost(" ") if text[-1:].strip() else None
    if position == len(token):
        yield cost + (word_end_cost or 0), text.rstrip()
        return
    char, prefix = token[position], token[:position]
    arcs = []
    substitution_cost = 0 if char.isalpha() else 1.5
    for letter in char if char.isalpha() else LEET_SUBSTITUTIONS.get(char, ""):
        arcs.append((letter, substitution_cost + ngram_cost(letter)))
        if text.endswith(letter):
            arcs.append(
                ("", substitution_cost + (0.3 if prefix.endswith(char * 2) else 3))
            )
    if not char.isalpha():
        deletion_cost = (
            0.3 if prefix.endswith(char) else 4 if char in LEET_SUBSTITUTIONS else 1
        )
        arcs += [("", deletion_cost)] + (
            [] if word_end_cost is None else [(" ", deletion_cost + word_end_cost)]
        )
    for output, arc_cost in arcs:
        yield from enumerate_lattice_paths(
            token, costs, text + output, cost + arc_cost, position + 1
        )


def test_decoder_finds_minimum_cost_path(insult_model):
    rng = random.Random(0)
    costs = insult_model.character_costs
    decoder = LatticeDecoder(costs)
    for token in ("".join(rng.choices("stiidoo1057$!.-", k=7)) for _ in range(300)):
        paths = list(enumerate_lattice_paths(token, costs))
        decoded = decoder.decode(token)
        decoded_cost = min(cost for cost, text in paths if text == decoded)
        assert decoded_cost == pytest.approx(min(paths)[0])


def test_quality_model_uses_untruncated_examples_and_matches_reference_scores(spark):
    tail_phrase = "only at the very end of a long example"
    good_texts = [
        f"{random_text(600, n)} {tail_phrase} {random_text(5, -n)}" for n in range(40)
    ]
    bad_texts = [
        random_text(100, n).upper().replace(" ", "!!! ") for n in range(40, 80)
    ]
    docs_df = documents(spark, enumerate(good_texts + bad_texts))
    model = fit_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 40) AS label")
    )
    assert all(
        tail_phrase.encode() in scorer.dictionaries[0][1] for scorer in model.scorers
    )

    def compressed_size(blocks, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False)
        return sum(len(compressor.compress(block.encode())) for block in blocks)

    def to_char_classes(block):
        char_classes = [("0", str.isdigit), ("A", str.isupper), ("a", str.islower)]
        return "".join(
            next((symbol for symbol, predicate in char_classes if predicate(c)), c)
            for c in block
        )

    def log_odds(text, scorer):
        blocks = [text[offset : offset + 2048] for offset in range(0, len(text), 2048)]
        views = zip([blocks, list(map(to_char_classes, blocks))], scorer.dictionaries)
        bytes_saved = [
            compressed_size(view, bad_dict) - compressed_size(view, good_dict)
            for view, (bad_dict, good_dict) in views
        ]
        calibration = scorer.calibration
        features = np.array([*bytes_saved, 128]) / (len(text) + 128)
        return calibration.intercept + calibration.weights @ features.clip(
            *calibration.limits
        )

    texts = [
        "",
        "Hello 42.",
        random_text(900, 99).replace("é", "e"),
        "BUY!!! NOW!!! " * 300,
    ]
    expected_logits = [
        sum(log_odds(text, scorer) for scorer in model.scorers) / 2 for text in texts
    ]
    scored_df = documents(spark, enumerate(texts)).withColumn(
        "p", quality_score(F.col("text"), model)
    )
    actual_scores = [score for _, score in collect_tuples(scored_df, "doc_id", "p")]
    assert actual_scores == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in expected_logits]
    )
