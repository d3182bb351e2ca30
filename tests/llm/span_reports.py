"""Pure-Python reference implementations of the scans that report spans."""

import hashlib
import re


def find_regex_spans(rules, text):
    """Return (kind, start, end) for each valid match of the (pattern, validator) rules, sorted by start, then rule order."""
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    )
    return tuple(sorted(spans, key=lambda span: span[1]))


def expected_report(rules, rows):
    """Yield the expected span report rows, assuming that only `rules` match the texts."""
    for doc_id, text in rows:
        spans = find_regex_spans(rules, text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in rules)
        yield doc_id, *counts, hashlib.sha256(
            serialized.encode()
        ).hexdigest(), serialized


def collect_spans(df, column, kinds):
    """Collect (doc_id, spans) for each row, keeping only spans of the given kinds."""
    rows = df.select("doc_id", column).collect()
    return [
        (doc_id, tuple(tuple(span) for span in spans if span.kind in kinds))
        for doc_id, spans in rows
    ]
