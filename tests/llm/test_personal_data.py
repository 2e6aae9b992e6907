"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from sunledger.llm import jobs
from sunledger.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    documents,
    sort_rows,
    random_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_tuples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card_number(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_report(rows):
    for doc_id, text in rows:
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in PII_FORMATS.items()
        ]
        serialized_spans = ",".join(span for kind_spans in spans for span in kind_spans)
        yield doc_id, *map(len, spans), hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest()


def discover_pii_spans(spark, texts, **options):
    result_rows = find_personal_data(
        documents(spark, enumerate(texts)), **options
    ).collect()
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in result_rows
        for span in row.spans
        if not span.seed
    }


def test_seeds_are_validated_regex_matches(spark, fleet, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"0159 .-+@(a_😀\n",
        "1.2.",
        "255.",
        "256",
        "4111 1111",
        "+1 (555) 01",
        "a@b.c",
        "0000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [text for (text,) in read_stored_rows(fleet, "documents", "text")]
    rows = [
        *enumerate([*texts, None]),
        *[(-1, "a@b.c+d@e.f")] * 2,
        (-1, "0001.2.3.4"),
        (None, ""),
    ]
    report_df = jobs.personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    expected = sort_rows(expected_report(rows))
    assert collect_tuples(report_df, *report_df.columns[:6]) == expected
    assert all(
        sum(row[kind_index] for row in expected) > 20 for kind_index in range(1, 5)
    )


def test_redaction_handles_long_runs_and_many_matches(spark):
    texts = ["7" * 500_000, "7 " * 250_000, "a" * 500_000 + "@", "é 192.0.2.1" * 30_000]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)))
    assert collect_tuples(redacted_df, "doc_id", "text") == list(
        enumerate([*texts[:3], "é <IP>" * 30_000])
    )


def test_bootstrapping_discovers_new_identifiers_across_iterations(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(40)]
    texts = [
        f"{random_text(3, n)} telephone: +1 555 010 {n:04d} {random_text(3, -n)}"
        for n in range(400)
    ]
    texts += [
        f"{context} {number}"
        for number in local_numbers
        for context in ("telephone:", "please dial")
    ]
    texts += [
        "please dial 555-0199",
        "see 555-0100",
        "order 123456789",
        "please dial later",
    ]
    first_iteration_spans = {("phone", number) for number in local_numbers}
    assert discover_pii_spans(spark, texts, iterations=1) == first_iteration_spans
    assert discover_pii_spans(spark, texts) == first_iteration_spans | {
        ("phone", "555-0199")
    }


def test_duplicates_and_ambiguous_contexts_do_not_produce_trusted_patterns(spark):
    duplicate_texts = ["write to one@example.com"] * 50 + ["write to user12345"]
    ambiguous_texts = [
        f"the {value}"
        for n in range(30)
        for value in (f"u{n}@example.com", f"part-{n:04d}")
    ]
    assert discover_pii_spans(spark, duplicate_texts + ambiguous_texts) == set()


def test_redaction_replaces_only_pii_spans(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing in 2024", "nothing in 2024"),
        (
            "\ufeff😀 a@example.com, then 192.0.2.1\ufeff!",
            "\ufeff😀 <EMAIL>, then <IP>\ufeff!",
        ),
        ("4111 1111 1111 1111", "<CARD>"),
        ("x a@192.0.2.1.example.com y +1 555 010 0199", "x <EMAIL> y <PHONE>"),
    ] * 2
    docs_df = documents(spark, [(n % 6, before) for n, (before, _) in enumerate(cases)])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_tuples(redacted_df, "doc_id", "text") == sort_rows(
        (n % 6, after) for n, (_, after) in enumerate(cases)
    )


def test_context_from_high_entropy_secrets_detects_low_entropy_secrets(spark):
    keys = [hashlib.sha1(b"%d" % n).hexdigest() for n in range(30)] + ["a1" * 20]
    clean_texts = ['he said "internationalisation-in-2024"', f"commit {'0f' * 20}"]
    texts = [
        f'{random_text(3, n)} token = "{key}" {random_text(3, -n)}'
        for n, key in enumerate(keys)
    ]
    assert ("secret", keys[-1]) in discover_pii_spans(spark, texts + clean_texts)
    redacted_df = redact_personal_data(documents(spark, enumerate(texts + clean_texts)))
    expected = [text.replace(key, "<SECRET>") for text, key in zip(texts, keys)]
    assert collect_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(expected + clean_texts)
    )


def test_confidence_scores_match_reference(spark):
    rng = random.Random(2)
    seeds = {f"u{n}@example.com": "email" for n in range(30)}
    seeds |= {f"192.0.2.{n}": "ip" for n in range(30)}
    unlabeled = [f"code{n:04d}" for n in range(60)]
    values_by_context = {
        f"cue{letter}": [
            *rng.sample(list(seeds)[start : start + 33], rng.randint(4, 25)),
            *rng.sample(unlabeled, rng.randint(2, 14)),
        ]
        for letter, start in zip("abcdefghijklmn", [0, 27] * 7)
    }

    def wilson_lower_bound(hits, n, z=1.645):
        return (hits + z * z / 2 - z * math.sqrt(hits * (n - hits) / n + z * z / 4)) / (
            n + z * z
        )

    labels = {value: (1.0, kind) for value, kind in seeds.items()}
    for _ in range(2):
        previous_labels = dict(labels)
        for values in values_by_context.values():
            support = Counter()
            for confidence, kind in filter(None, map(previous_labels.get, values)):
                support[kind] += confidence
            best_label = max(
                (wilson_lower_bound(hits, len(values)), kind)
                for kind, hits in support.items()
            )
            if best_label[0] >= 0.5:
                labels |= {
                    value: max(best_label, labels.get(value, best_label))
                    for value in values
                }

    texts = [
        f"{context} {value}"
        for context, values in values_by_context.items()
        for value in values
    ]
    rows = find_personal_data(
        documents(spark, enumerate(texts)), iterations=2
    ).collect()
    actual = {
        texts[row.doc_id][span.start : span.end]: (span.confidence, span.kind)
        for row in rows
        for span in row.spans
    }
    assert actual == {
        value: (pytest.approx(score), kind) for value, (score, kind) in labels.items()
    }
    assert len(seeds) < len(labels) < len(seeds) + len(unlabeled)
