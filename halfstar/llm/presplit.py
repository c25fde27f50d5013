r"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently.

Words are the matches of the standard byte-level regex below. Boundaries are computed for a whole
batch at once by comparing the character classes of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers

from halfstar.llm.ragged import RaggedArray, factorize

# Maps each character class to a representative character.
CHAR_CLASSES = {r"[^\s\p{L}\p{N}]": "!", r"\p{L}": "a", r"\p{N}": "0", r"\s": " "}
SPACE = ord(" ")
CONTRACTION_PATTERN = rb"'(?:s|t|re|ve|m|ll|d)"


def find_word_starts(texts: RaggedArray, added_tokens: Sequence[bytes]) -> np.ndarray:
    """Return the start byte offset of each word, treating each added token as a separate word."""
    data = texts.values.tobytes()
    added_spans = _find_added_token_spans(data, texts.offsets, added_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[added_spans] = True

    classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. An ASCII space becomes its prefix.
    is_whitespace = classes == SPACE
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_space = texts.values[:-1] == SPACE
    is_start[1:-1] &= ~(precedes_word & is_space)
    is_start[:-2] |= precedes_word & is_space
    is_start[
        _find_character_starts(texts.values, np.flatnonzero(precedes_word & ~is_space))
    ] = True

    for match in re.finditer(CONTRACTION_PATTERN, data):
        start, end = match.span()
        if is_start[start] and not is_boundary[start + 1 : end].any():
            is_start[start + 1 : end], is_start[end] = False, True
    for start, end in added_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start[:-1])


def _find_added_token_spans(
    data: bytes, offsets: np.ndarray, tokens: Sequence[bytes]
) -> np.ndarray:
    found_tokens = sorted(
        (token for token in tokens if token in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
    text_bounds = pairwise(offsets) if found_tokens else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(data, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: bytes) -> np.ndarray:
    """Map each byte to the representative character of its character class."""
    ascii_classes = _classify_characters("".join(map(chr, range(128)))) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = data.translate(None, bytes(range(128))).decode()
    code_points, indices = factorize(
        np.frombuffer(non_ascii.encode("utf-32-le"), "<u4")
    )
    non_ascii_classes = np.frombuffer(
        _classify_characters("".join(map(chr, code_points))), np.uint8
    )
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[classes == 0] = np.repeat(non_ascii_classes[indices], byte_widths[indices])
    return classes


def _classify_characters(characters: str) -> bytes:
    """Classify with the ``tokenizers`` regex engine, since Unicode versions differ by library."""
    steps = [
        normalizers.Replace(Regex(pattern), char)
        for pattern, char in CHAR_CLASSES.items()
    ]
    return normalizers.Sequence(steps).normalize_str(characters).encode()


def _find_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    for _ in range(3):
        positions = positions - (data[positions] >> 6 == 0b10)
    return positions
