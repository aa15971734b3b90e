"""Pre-tokenize text into the pieces that byte-level BPE encodes independently.

Which characters are letters or digits depends on the Unicode version. tiktoken uses 16.0, so characters assigned
later are treated as symbols here too, even if a newer ``regex`` release recognizes them.
"""

from __future__ import annotations

import re

import regex

# The pre-tokenization pattern used by the public rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN always splits at the start of a whitespace run, regardless of the surrounding text.
SAFE_SPLIT_PATTERN = r"(?<=\S)\s"

# The code points of the letters and digits assigned after Unicode 16.0.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_RECENT_CHAR_RANGES = "".join(
    re.sub(r"\w+", lambda match: chr(int(match[0], 16)), RECENT_CODE_POINTS).split()
)

# Check one bounding range first to reject most characters before testing the individual ranges.
_RECENT_CHAR_REGEX = re.compile(
    f"[{_RECENT_CHAR_RANGES[0]}-{_RECENT_CHAR_RANGES[-1]}](?<=[{_RECENT_CHAR_RANGES}])"
)
_DEFAULT_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_PINNED_SPLIT_REGEX = regex.compile(
    re.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{_RECENT_CHAR_RANGES}]]",
        SPLIT_PATTERN,
    ),
    regex.V1,
)


def pretokenize(text: str) -> list[str]:
    """Split text into ordered pieces. The slower Unicode-pinned pattern is used only when the result could differ."""
    return (
        _PINNED_SPLIT_REGEX
        if not text.isascii() and _RECENT_CHAR_REGEX.search(text)
        else _DEFAULT_SPLIT_REGEX
    ).findall(text, concurrent=False)
