"""Words and word shingles of whole texts as 64-bit hashes, for use inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only the letters A-Z are lower-cased.  Python's
``bytes.lower`` and ``bytes.split`` follow exactly these rules on UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Fixed odd multipliers, one per position in a shingle (digits of pi, made odd).
_POSITION = np.array([0x243F6A8885A308D3, 0x13198A2E03707345, 0xA4093822299F31D1,
                      0x082EFA98EC4E6C89, 0x452821E638D01377], dtype=np.uint64)
SHINGLE_WORDS = len(_POSITION)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text in order; none for a null or blank text."""
    return text.encode().lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, equal on every machine."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    hashes = hash_words(split_words(text))
    if not len(hashes):
        return hashes
    width = min(SHINGLE_WORDS, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for position in range(width):
        total += hashes[position:position + count] * _POSITION[position]
    return np.unique(mix(total))
