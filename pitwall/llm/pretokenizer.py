"""Byte-level tokenizer steps that run before BPE merges: special token handling, normalisation and splitting."""

import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Default split pattern for byte-level tokenizers, used when the tokenizer file doesn't define one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PICTOGRAPHS = "\U0001f300-\U0001faff"


class PreTokenizer:
    """Splits text into words as configured by the parsed tokenizer `file`. BPE merges never cross word boundaries.

    The Python implementation is several times faster than `hf_tokenizer`, but their Unicode versions differ. Passages
    with recently assigned code points therefore fall back to `hf_tokenizer` for normalisation and splitting.
    """

    def __init__(self, file: dict, hf_tokenizer: Tokenizer) -> None:
        added_tokens = file["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "Only added tokens that match exactly as written are supported"
            )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_steps(file["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _word_pattern(_get_steps(file["pre_tokenizer"], "pretokenizers"))
        )
        stable_chars = "".join(
            filter(
                lambda char: unicodedata.ucd_3_2_0.category(char) != "Cn",
                map(chr, range(2**16)),
            )
        )
        self._recent = re.compile(
            f"[^{_to_char_class_ranges(stable_chars)}{_PICTOGRAPHS}]"
        )
        self._library_normaliser = hf_tokenizer.normalizer
        self._library_splitter = hf_tokenizer.pre_tokenizer

    def passages(self, text: str) -> list[str]:
        """Split `text` into alternating ordinary passages (possibly empty) and special tokens."""
        return self._special.split(text)

    def words(self, passage: str) -> list[str]:
        if self._recent.search(passage):
            passage = (
                self._library_normaliser.normalize_str(passage)
                if self._normalisers
                else passage
            )
            return [
                passage[start:end]
                for _, (start, end) in self._library_splitter.pre_tokenize_str(passage)
            ]
        for normalise in self._normalisers:
            passage = normalise(passage)
        return self._word.findall(passage, concurrent=False)


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.sub, pattern, content.replace("\\", r"\\"), concurrent=False
            )
        case {"type": "Lowercase"}:
            # Tokenizers lowercase each character independently, so bypass Python's word-final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"Unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _to_char_class_ranges(sorted_chars: str) -> str:
    """Return the body of a regex character class matching exactly these characters, given in ascending order."""
    code_points = set(map(ord, sorted_chars))
    range_starts = (char for char in sorted_chars if ord(char) - 1 not in code_points)
    range_ends = (char for char in sorted_chars if ord(char) + 1 not in code_points)
    return "".join(
        f"\\u{ord(first):04x}-\\u{ord(last):04x}"
        for first, last in zip(range_starts, range_ends)
    )
