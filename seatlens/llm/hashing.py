"""Rolling hashes of word n-grams and band selection for MinHash LSH."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# The odd number nearest to 2**64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_tokens(tokens: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each token, stable across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def rolling_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield an array of n-gram hashes for each n from 1 to `max_n`, capped at the word count."""
    ngram_hashes = word_hashes
    for n in range(1, min(max_n, len(word_hashes)) + 1):
        yield ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * ROLLING_HASH_MULTIPLIER + word_hashes[n:]


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """Return distinct word n-gram hashes. A non-empty text under n words yields one shingle."""
    word_hashes = hash_tokens(text.split())
    if not len(word_hashes):
        return word_hashes
    *_, ngram_hashes = rolling_hashes(word_hashes, n)
    ngram_hashes.sort()
    return ngram_hashes[np.append(True, ngram_hashes[1:] != ngram_hashes[:-1])]


class Banding(NamedTuple):
    """MinHash LSH parameters: `bands` of `rows` hashes. Two sets collide if any band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` at the given `similarity`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        min_hashes = math.ceil(math.log1p(-recall) / math.log1p(-similarity))
        raise ValueError(
            f"a recall of {recall} at similarity {similarity} needs {min_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands
