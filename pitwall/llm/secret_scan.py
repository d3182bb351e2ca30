"""Detect and mask credentials using only built-in Spark functions, without a shuffle.

Three patterns are always reported as secrets. Any other long token is reported if `randomness` classifies it as
randomly generated, with the false discovery rate controlled per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import spans
from pitwall.llm.expressions import let
from pitwall.llm.randomness import filter_random_candidates

SHAPED_KINDS = ("assign", "access", "hex")
KINDS = (*SHAPED_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.01

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = "[0-9a-f]{32,}"

# The randomness tests have too little statistical power on shorter tokens.
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
# These character transitions suggest encoded data. Plain words and numbers lack them, even when joined by punctuation.
_ENCODING_HINT_PATTERN = "[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]"


def find_secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return (kind, start, end) in code points for each secret in `text`, sorted by start, then by `KINDS` order.

    `assign` is a name such as password or token together with a value of 8 or more characters, `access` an access
    key id and `hex` a run of 32 or more hex digits. `random` is a token that passes the randomness tests. Spans
    of different kinds may overlap. Null or empty text yields an empty array.
    """
    assignments = F.filter(
        spans.find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    tokens = F.filter(
        spans.find_matches(text, _TOKEN_PATTERN),
        lambda match: match["value"].rlike(_ENCODING_HINT_PATTERN),
    )
    random_tokens = F.filter(
        filter_random_candidates(tokens, false_discovery_rate),
        lambda match: ~match["value"].rlike(
            f"^(?:{_ACCESS_KEY_PATTERN}|{_HEX_KEY_PATTERN})$"
        ),
    )
    by_kind = (
        assignments,
        spans.find_matches(text, _ACCESS_KEY_PATTERN),
        spans.find_matches(text, _HEX_KEY_PATTERN),
        random_tokens,
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(_with_kind_rank(matches, rank) for rank, matches in enumerate(by_kind))
        )
    )
    return F.transform(sorted_spans, _with_kind_name)


def with_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a `secrets` column with the result of `find_secret_spans`, replacing any existing column of that name.

    Rows are processed independently, so null ids, duplicates and empty input need no special handling. Texts are
    scanned in full regardless of length.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(docs["text"], false_discovery_rate)
    )


def mask_secrets(
    text: Column,
    mask: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> Column:
    """Replace each secret in `text` with `mask`. Overlapping secrets share one mask, and nulls are preserved."""
    return let(
        find_secret_spans(text, false_discovery_rate),
        lambda secrets: spans.mask_spans(text, secrets, mask),
    )


def _with_kind_rank(matches: Column, rank: int) -> Column:
    return F.transform(
        matches,
        lambda one: F.struct(
            one["start"].alias("start"),
            F.lit(rank).alias("rank"),
            one["end"].alias("end"),
        ),
    )


def _with_kind_name(one: Column) -> Column:
    kind = F.lit(list(KINDS))[one["rank"]]
    return F.struct(
        kind.alias("kind"), one["start"].alias("start"), one["end"].alias("end")
    )
