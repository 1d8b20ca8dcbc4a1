"""Test PII sanitisation against reference regexes and counts. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from loangauge.llm import queries
from loangauge.llm.identifiers import PiiPattern
from loangauge.llm.sanitisation import (
    SanitisationPolicy,
    find_revealing_terms,
    sanitise,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    prose,
    uses_python_workers,
    table,
    write_folder,
)
from tests.support import values


def passes_luhn(match):
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pii_detection_matches_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.c",
        "_x@y.z",
        "1.2.3.4",
        "0255.0.0.256",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "12",
    ]
    fragments += "@+.-  \né😀x"
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]
    result_df = queries.personal_data(
        spark, write_folder(tmp_path, documents=list(enumerate(texts)))
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and not uses_python_workers(result_df)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = reference_spans(texts[doc_id])
        serialised_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in expected_spans
        )
        assert counts == [
            sum(span[0] == pii_type for span in expected_spans)
            for pii_type in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and spans.startswith(serialised_spans)


@pytest.fixture(scope="module")
def letters():
    """Return texts in which two names co-occur with one email address. Only the first name has a common prefix."""
    signed_texts = [
        f"the {word} Marlowna Zyxquist zq@mail.example"
        for word in ("first", "second", "third", "fourth")
    ]
    filler_texts = [
        f"the {prose(n, 20)} market note first second third fourth" for n in range(60)
    ]
    return [
        "😀 Ask MARLOWNA zyxquist, not Zyxquister.",
        *signed_texts,
        "the Quillby note qq@mail.example",
        *filler_texts,
    ]


def test_disclosure_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(400)]
    samples = [
        (rng.choices(vocabulary, range(400), k=4), rng.choice([None, 0, 0, 1, n]))
        for n in range(300)
    ]
    texts = [
        " ".join(words) + f" e{entity}@mail.example" * (entity is not None)
        for words, entity in samples
    ]
    term_counts = Counter(re.findall(r"\w+", " ".join(texts)))
    entity_counts = Counter(entity for _, entity in samples)
    cooccurrences = Counter(
        (word, entity)
        for words, entity in samples
        for word in words
        if entity is not None
    )
    expected = {}
    for (word, entity), count in cooccurrences.items():
        prior = 4 * entity_counts[entity] / term_counts.total()
        if (
            disclosure := math.log(count / (term_counts[word] + 0.25) / prior)
            / -math.log(prior)
        ) >= 0.8:
            expected.setdefault(word, []).append(pytest.approx(disclosure))
    actual = dict(
        values(
            find_revealing_terms(
                make_documents_df(spark, texts), SanitisationPolicy(threshold=0.8)
            ),
            "term",
            "disclosure",
        )
    )
    assert (
        actual.keys() == expected.keys()
        and len(actual) > 9
        and all(actual[word] in expected[word] for word in actual)
    )


def test_sanitises_revealing_terms_even_when_entity_is_absent(spark, letters):
    rows = (
        sanitise(make_documents_df(spark, letters), SanitisationPolicy(threshold=0.9))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].sanitised == "😀 Ask MAR* [removed], not Zyxquister."
    assert list(map(tuple, rows[0].spans)) == [
        (6, 14, "generalised"),
        (15, 23, "removed"),
    ]
    assert rows[1].sanitised == "the first Mar* [removed] [email]"
    assert all(row.sanitised == row.text and not row.spans for row in rows[6:])


def test_redacts_name_near_single_occurrence_email_and_keeps_common_words(
    spark, letters
):
    result_df = sanitise(make_documents_df(spark, letters)).filter("doc_id = 5")
    assert values(result_df, "sanitised") == ["the [removed] note [email]"]


def test_supports_custom_pii_patterns(spark):
    policy = SanitisationPolicy({"illness": PiiPattern("(?i)dragon pox")})
    assert values(
        sanitise(make_documents_df(spark, ["Dragon Pox, a@b.c"]), policy), "sanitised"
    ) == ["[illness], a@b.c"]


def test_handles_edge_case_rows(spark):
    repetitive_text = " ; ".join(
        ["a" * 300_000 + " @", "1" * 300_000, "1 " * 100_000, "+1" + "(" * 100_000]
    )
    expected_by_text = {
        None: "",
        "": "",
        "+1.22.33.44 55 or 1.2.3.4@a.b.": "[phone] or [email].",
        f"{repetitive_text} x@y{'.z' * 50_000}": f"{repetitive_text} [email]",
        "é 10.0.0.1 " * 20_000: "é [ip] " * 20_000,
    }
    docs_df = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text in expected_by_text] * 2)
    )
    rows = sanitise(docs_df, SanitisationPolicy(threshold=1.1)).collect()
    assert len(rows) == 10 and all(
        row.sanitised == expected_by_text[row.text] for row in rows
    )
    assert sorted(len(row.spans) for row in rows)[::2] == [0, 0, 1, 4, 20_000]
    assert_conflicting_columns_preserved(rows, but=["spans"])
