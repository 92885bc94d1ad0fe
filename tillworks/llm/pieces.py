"""Pre-tokenization: split texts into the pieces within which byte-pair encoding applies merges.

Which characters count as letters or digits depends on the regex engine's Unicode version. To keep token ids stable,
splitting is pinned to Unicode 16, matching tiktoken: characters assigned in later versions are treated as symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillworks.llm.arrays import iter_utf8_bytes

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points that the regex package classifies as letters or numbers but that are unassigned in Unicode 16.
NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
NEWER_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

# A code point that no version of Unicode will assign.
UNICODE_NONCHARACTER = chr(0xFDD0)

_NEWER_UNICODE_PATTERN = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in (NEWER_UNICODE_LETTERS + NEWER_UNICODE_NUMBERS).split()
    )
)


def split_texts(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the pattern's matches for each text. Nulls are treated as empty, and invalid UTF-8 is replaced."""
    compiled = regex.compile(pattern)
    for raw_bytes, has_newer_chars in zip(
        iter_utf8_bytes(texts),
        pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN).to_pylist(),
    ):
        text = raw_bytes.decode(errors="replace")
        if has_newer_chars:
            yield [
                text[slice(*match.span())]
                for match in compiled.finditer(
                    regex.sub(_NEWER_UNICODE_PATTERN, UNICODE_NONCHARACTER, text)
                )
            ]
        else:
            yield compiled.findall(text, concurrent=False)
