"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random

from pitwall.llm import queries
from pitwall.llm.personal_data import (
    KINDS,
    PATTERN_KINDS,
    mask_personal_data,
    with_personal_data,
)
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import documents, make_edge_case_documents, load_sample_documents
from tests.llm.span_reports import expected_report, collect_spans, find_regex_spans


def extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def is_card(match):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def test_pattern_detection_matches_reference_regexes_on_random_and_edge_case_rows(
    spark,
):
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "256",
        "0007",
        "4111",
        "5550123",
        ".1",
        ".1.2",
        ".",
        "-",
        " ",
        "(",
        ")",
        "+",
        "+1",
    ]
    fragments += ["@", "a", "b.c", "%", "_", "😀", "٣", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(6000)]
    rows = [
        *enumerate([*texts, "7 " * 50_000, "a@" * 20_000, "+1" * 20_000]),
        *make_edge_case_documents(),
    ]
    actual = collect_spans(
        with_personal_data(documents(spark, rows)), "personal_data", PATTERN_KINDS
    )
    # Strip the long run of "z": it has no anchor character, so it cannot match, and the regexes would take quadratic time.
    expected = [
        (doc_id, find_regex_spans(RULES, (text or "").rstrip("z")))
        for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert {span[0] for _, spans in actual for span in spans} == set(PATTERN_KINDS)
    assert with_personal_data(documents(spark, [])).isEmpty()


def test_query_detects_pii_patterns_without_false_positives_in_prose(spark, sample_dir):
    expected = list(expected_report(RULES, load_sample_documents(sample_dir)))
    assert to_multiset(
        queries.personal_data_findings(spark, sample_dir)
    ) == to_multiset(expected)


def test_detects_valid_values_from_url_schemes_and_context_cues(spark):
    expected = {
        "see ftp://ann:s3cret@files/ or https://example.com/a@b": [
            ("login", "ann:s3cret")
        ],
        "from 2001:db8::8a2e:370 via ::1 in std::vector and abc::def": [
            ("ipv6", "2001:db8::8a2e:370")
        ],
        "IPv6: 2001:db8:0:0:0:0:2:1.": [("ipv6", "2001:db8:0:0:0:0:2:1")],
        "Tel. (030) 555-0123. The hotel 5550123 has telephone 12": [
            ("local_phone", "(030) 555-0123")
        ],
        "IBAN: GB82 WEST 1234 5698 7654 32 BIC X": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "iban GB82WEST12345698765433": [],
        "Social Security number 219-09-9999, SSN 000-12-3456": [("ssn", "219-09-9999")],
        "account no. 0012345678 on account of 3 things": [("account", "0012345678")],
        "at 12b Old Mill Road, by 3 Big Streets, on Main Street": [
            ("street", "12b Old Mill Road")
        ],
        "account": [],
    }
    rows = list(enumerate(expected))
    contextual_kinds = set(KINDS) - set(PATTERN_KINDS)
    spans_by_id = dict(
        collect_spans(
            with_personal_data(documents(spark, rows)),
            "personal_data",
            contextual_kinds,
        )
    )
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans_by_id[doc_id]]
        for doc_id, text in rows
    } == expected


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        "😀 root@10.0.0.1, +1 (555) 010-0199.": "😀 [PRIVATE], [PRIVATE].",
        "v1.2": "v1.2",
        "": "",
        None: None,
    }
    docs = documents(spark, list(enumerate(expected)))
    assert (
        dict(to_tuples(docs.select("text", mask_personal_data(docs["text"]))))
        == expected
    )
