"""Vectorised word hashing of whole text columns.

Texts arrive as Arrow string arrays. Words are found on the UTF-8 bytes with one table lookup a
byte, and every word gets a 64-bit hash, so shingles and windows can be compared as numbers
without building a Python string per word. ``A`` to ``Z`` hash as lower case unless asked otherwise.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time. Longer texts are cut between words, so memory stays bounded.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def _letters_and_digits() -> np.ndarray:
    """Bytes of words made of digits, ASCII letters and every non-ASCII character."""
    table = np.zeros(256, bool)
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = True
    table[128:] = True
    return table


def _not_white_space() -> np.ndarray:
    """Bytes of words that end only at a space, tab, line break or form feed."""
    table = np.ones(256, bool)
    table[0x20] = False
    table[0x09:0x0E] = False
    return table


#: Word characters for matching passages regardless of punctuation.
ALPHANUMERIC = _letters_and_digits()
#: Word characters for comparing texts with their punctuation.
NON_SPACE = _not_white_space()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the power 0..n-1, and the inverses, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _blocks(is_word: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of about ``BLOCK_BYTES``, cut where no word is split."""
    cuts, lo, n = [], 0, len(is_word)
    while n - lo > BLOCK_BYTES:
        window = is_word[lo : lo + BLOCK_BYTES]
        back = int(np.argmin(window[::-1]))
        if not window[len(window) - 1 - back]:
            hi = lo + len(window) - back
        else:  # one word fills the block: go on to its end
            ahead = np.flatnonzero(~is_word[lo + BLOCK_BYTES :])
            hi = lo + BLOCK_BYTES + int(ahead[0]) if len(ahead) else n
        cuts.append((lo, hi))
        lo = hi
    return [*cuts, (lo, n)] if n > lo else cuts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offset of each text. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def locate_words(
    texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``hash_words`` returns, and the first byte of each word in ``text_bytes(texts)``."""
    data, text_at = text_bytes(texts)
    hashes, starts = [], []
    values = _byte_values(fold_case)
    # Texts follow each other without a gap, so a text's first byte also starts a word.
    first = np.zeros(len(data) + 1, bool)
    first[text_at] = True
    is_word = word_bytes[data]
    for lo, hi in _blocks(is_word):
        word, start_of_text = is_word[lo:hi], first[lo : hi + 1]
        before = np.concatenate(([False], word))
        after = np.concatenate((word, [False]))
        begin = np.flatnonzero(after & (~before | start_of_text))
        end = np.flatnonzero(before & (~after | start_of_text))
        size = max(BLOCK_BYTES, 1 << (hi - lo - 1).bit_length())
        power, inverse = _powers(size)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * power[: hi - lo], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * inverse[begin]))
        starts.append(begin + lo)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(text_at), np.int64), np.zeros(0, np.int64)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, text_at), starts


def hash_words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
    return locate_words(texts, word_bytes, fold_case)[:2]


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words; runs may cross from one text to the next."""
    count = max(0, len(hashes) - n + 1)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total += hashes[i : i + count] * factors[i]
    return mix(total)


def slices(texts: pa.Array, max_bytes: int = 4 * BLOCK_BYTES):
    """Row ranges of a batch whose texts hold about ``max_bytes`` together (a longer text alone)."""
    _, at = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + max_bytes, "right")) - 1)
        yield lo, hi
        lo = hi
