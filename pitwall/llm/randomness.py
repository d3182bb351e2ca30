"""Distinguish randomly generated strings from natural text with statistical tests, using only built-in Spark functions.

Each string is tested against the smallest encoding that contains all its characters. Three tests give z-scores for
its deviation from a uniform sample: a chi-squared test on character frequencies, a runs test on character classes,
and a serial correlation test on adjacent characters. For a random string, their combined distance stays near 1.5 at
any length. For names, paths and counters, it grows by about the square root of the length or more.

The null hypothesis is that a string is natural text. The p-value is the probability that natural text of the same
length is this close to uniform, so a short string must be closer to uniform than a long one to count as random.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.expressions import let, array_sum

# The character classes of each encoding, from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "-_"),
}

_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"

# Natural text of length n is assumed to be at least this multiple of sqrt(n) away from uniform.
_NATURAL_TEXT_DISTANCE = 1.0


def infer_encoding(value: Column) -> Column:
    """Return (name, alphabet, same_2, same_3) for the smallest encoding that covers `value`, or null if none does.

    `same_k` is the probability that k random characters belong to the same class.
    """

    def match_encoding(name: str, char_classes: tuple[str, ...]) -> Column:
        alphabet = "".join(char_classes)
        same_class_probs = {
            f"same_{k}": sum(
                (len(chars) / len(alphabet)) ** k for chars in char_classes
            )
            for k in (2, 3)
        }
        fields = (
            F.lit(literal).alias(field)
            for field, literal in {
                "name": name,
                "alphabet": alphabet,
                **same_class_probs,
            }.items()
        )
        return F.when(F.translate(value, alphabet, "") == "", F.struct(*fields))

    return F.coalesce(
        *(
            match_encoding(name, char_classes)
            for name, char_classes in ENCODINGS.items()
        )
    )


def randomness_scores(value: Column, encoding: Column) -> Column:
    """Return (uniformity, runs, serial) z-scores for a string of at least two characters.

    Each score is approximately standard normal if the string is random.
    """
    n = F.length(value).cast("double")
    k = F.length(encoding["alphabet"]).cast("double")

    counts = F.transform(
        F.split(encoding["alphabet"], ""),
        lambda char: n - F.length(F.replace(value, char)),
    )
    chi_squared = (
        array_sum(F.transform(counts, lambda count: count * count), "double") * k / n
        - n
    )
    uniformity = (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    same_2 = encoding["same_2"]
    same_3 = encoding["same_3"]
    transitions = F.regexp_count(value, F.lit(_CLASS_RUN_PATTERN)) - 1
    variance = (n - 1) * same_2 * (1 - same_2) + 2 * (n - 2) * (
        same_3 - same_2 * same_2
    )
    runs = (transitions - (n - 1) * (1 - same_2)) / F.sqrt(variance)

    def multiply_adjacent(codes: Column) -> Column:
        return F.transform(
            codes, lambda code, i: code * F.coalesce(F.get(codes, i + 1), F.lit(0.0))
        )

    centred_codes = F.transform(
        F.split(value, ""),
        lambda char: F.instr(encoding["alphabet"], char) - (k + 1) / 2,
    )
    serial = array_sum(let(centred_codes, multiply_adjacent), "double") / (
        (k * k - 1) / 12 * F.sqrt(n - 1)
    )

    return F.struct(
        uniformity.alias("uniformity"), runs.alias("runs"), serial.alias("serial")
    )


def written_p_value(value: Column) -> Column:
    """Return the p-value under the null hypothesis that `value` is natural text, or 1 if it fits no encoding.

    A small p-value means the string is too close to uniform for natural text of its length.
    """

    def euclidean_norm(scores: Column) -> Column:
        return F.sqrt(
            F.pow(scores["uniformity"], 2)
            + F.pow(scores["runs"], 2)
            + F.pow(scores["serial"], 2)
        )

    distance = let(
        infer_encoding(value),
        lambda encoding: let(randomness_scores(value, encoding), euclidean_norm),
    )
    return F.coalesce(
        let(distance - _NATURAL_TEXT_DISTANCE * F.sqrt(F.length(value)), _normal_cdf),
        F.lit(1.0),
    )


def filter_random_candidates(candidates: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs to those whose `value` is classified as randomly generated.

    Uses the weighted Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, Biometrika 2006). Long strings
    are rarely natural text, so they get a larger share of the false discovery budget.
    """

    def compute_weighted_p_values(strings: Column) -> Column:
        weights = F.transform(strings, lambda value: F.log(F.length(value)))
        return let(
            array_sum(weights, "double"),
            lambda total: F.zip_with(
                strings,
                weights,
                lambda value, weight: written_p_value(value) * total / weight,
            ),
        )

    def filter_significant(items: Column, p_values: Column) -> Column:
        within_threshold = F.filter(
            F.sort_array(p_values),
            lambda p, rank: p <= (rank + 1) * false_discovery_rate,
        )
        return let(
            F.array_max(within_threshold),
            lambda cutoff: F.filter(items, lambda _, i: p_values[i] <= cutoff),
        )

    return let(
        candidates,
        lambda items: let(
            compute_weighted_p_values(items["value"]),
            lambda p: filter_significant(items, p),
        ),
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with Page's formula (Applied Statistics, 1977)."""
    return 1 / (1 + F.exp(-1.5976 * z * (1 + 0.04417 * z * z)))
