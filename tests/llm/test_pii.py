"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm.identifiers import find_identifier_spans
from footfall.llm.pii import mask_personal_data, sanitise
from footfall.llm.queries import personal_data_spans
from footfall.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    assert_native_plan,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import to_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def brute_force_term_spans(texts: list[str]) -> list[list[tuple]]:
    """Return each text's quasi-identifier spans by computing PMI for every entity-term pair."""
    words = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    terms = [{word[0].lower() for word in doc_words} for doc_words in words]
    doc_freq = Counter(term for doc_terms in terms for term in doc_terms)
    identifier_spans = list(map(plain_spans, texts))
    docs_by_entity = defaultdict(set)
    for i, spans in enumerate(identifier_spans):
        for kind, start, end in spans:
            value = texts[i][start:end].lower()
            docs_by_entity[
                kind, re.sub(r"\D", "", value) if kind in ("card", "phone") else value
            ].add(i)

    risky_terms = [set() for _ in texts]
    for entity_docs in docs_by_entity.values():
        p_entity = len(entity_docs) / len(texts)
        for term in set().union(*(terms[i] for i in entity_docs)):
            cooccurrence_docs = [i for i in entity_docs if term in terms[i]]
            pmi = math.log(len(cooccurrence_docs) / doc_freq[term] / p_entity)
            if len(
                {texts[i] for i in cooccurrence_docs}
            ) >= 3 and pmi >= 0.9 * -math.log(p_entity):
                for i in cooccurrence_docs:
                    risky_terms[i].add(term)
    return [
        [
            ("term", *word.span())
            for word in words[i]
            if word[0].lower() in risky_terms[i]
            and all(
                end <= word.start() or start >= word.end()
                for _, start, end in identifier_spans[i]
            )
        ]
        for i in range(len(texts))
    ]


def collect_detected_spans(spark, texts: list[str]) -> list[list[tuple]]:
    docs_df = stage(create_documents_df(spark, enumerate(texts)))
    spans_by_doc = dict(
        docs_df.select("doc_id", find_identifier_spans(F.col("text"))).collect()
    )
    return [[tuple(span[:3]) for span in spans_by_doc[i]] for i in range(len(texts))]


def test_sample_spans_match_reference_implementation(spark, sample):
    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    doc_ids, texts = zip(*read_sample_rows(sample, "documents", "doc_id", "text"))
    expected = []
    for doc_id, identifier_spans, term_spans in zip(
        doc_ids, map(plain_spans, texts), brute_force_term_spans(texts)
    ):
        counts = (
            sum(span[0] == kind for span in identifier_spans)
            for kind in REFERENCE_PATTERNS
        )
        digest = hashlib.sha256(serialize_spans(identifier_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, serialize_spans(identifier_spans + term_spans))
        )
    result_df = personal_data_spans(spark, str(sample))
    assert_native_plan(result_df)
    assert to_sorted_rows(result_df) == to_sorted_rows(expected)


def test_fuzzed_identifiers_match_reference_patterns(spark):
    fragments = [
        *"a_@.-+( )0😀é\n",
        "b.c",
        "x@y.z",
        "1.2",
        "255.",
        "256",
        "0007.",
        "1.2.3.4",
        "+1",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (555) 010-9999",
        "99999999999",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts.append("a@b.c_d@e.f")
    assert collect_detected_spans(spark, texts) == list(map(plain_spans, texts))


def test_long_repetitions_do_not_overflow_stack_or_hide_later_matches(spark):
    prefixes = ["7" * 300_000, "7 " * 150_000, "a" * 300_000, "+1" + "(" * 299_998]
    actual = collect_detected_spans(
        spark,
        [f"{prefix}\nme@host.example" for prefix in prefixes] + ["a@b" + ".c" * 9**5],
    )
    assert actual == [[("email", 300_001, 300_016)]] * 4 + [
        [("email", 0, 3 + 2 * 9**5)]
    ]


@pytest.mark.usefixtures("as_if_large")
def test_terms_are_redacted_or_generalized_by_disclosure_risk(spark):
    background = [f"the mail of {random_text(6, seed)}" for seed in range(300)]
    pii_texts = [
        f"😀 the Quillfeather of Zembla, Q7@host.example w{n}" for n in range(3)
    ]
    pii_texts.append("quillfeather q7@HOST.example Zembla")
    duplicates = ["Onlyhere 10.0.0.1"] * 5
    texts = [*pii_texts, "Zembla is far", *duplicates, *background]
    rows = sorted(sanitise(create_documents_df(spark, enumerate(texts))).collect())

    assert [row.sanitised for row in rows] == [
        *(f"😀 the [REMOVED] of [NAME], [EMAIL] w{n}" for n in range(3)),
        "[REMOVED] [EMAIL] [NAME]",
        "Zembla is far",
        *["Onlyhere [IP]"] * 5,
        *background,
    ]
    term_spans = [
        [tuple(span[:3]) for span in row.spans if span.kind == "term"] for row in rows
    ]
    assert term_spans == brute_force_term_spans(texts)


def test_masking_preserves_edge_cases_and_fully_covers_overlapping_spans(spark):
    overlapping_row = (1, "call +4222222222222 or 1.2.3.4@host.example!")
    docs_df = create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, overlapping_row])
    masked_df = mask_personal_data(docs_df)
    expected = [*EDGE_CASE_DOCUMENTS, (1, "call [PHONE] or [EMAIL]!")]
    assert to_sorted_rows(masked_df.select("doc_id", "text")) == to_sorted_rows(
        expected
    )
    assert masked_df.columns == docs_df.columns
    assert_columns_preserved(masked_df)


def test_masks_all_emails_and_associated_names_in_long_address_lists(spark):
    n_entries = 20_000
    entries = "".join(f"Zoë{n} <z{n}@host.example>\ufeff, " for n in range(n_entries))
    texts = [f"{entries}list {word}" for word in ("one", "two", "three")] + [
        "a list"
    ] * 20
    masked_df = mask_personal_data(stage(create_documents_df(spark, enumerate(texts))))
    expected = [
        text.replace(entries, "[REMOVED] <[EMAIL]>\ufeff, " * n_entries)
        for text in texts
    ]
    assert to_sorted_rows(masked_df.select("doc_id", "text")) == to_sorted_rows(
        enumerate(expected)
    )


def test_no_terms_are_masked_when_entity_appears_in_every_document(spark):
    docs_df = create_documents_df(
        spark, [(n, f"Name a@b.example w{n}") for n in range(3)]
    )
    assert [row.sanitised for row in sorted(sanitise(docs_df).collect())] == [
        f"Name [EMAIL] w{n}" for n in range(3)
    ]
