"""Hashed word and character n-gram features for text."""

from dataclasses import dataclass

import numpy as np

from swellcast.llm.hashing import MULTIPLIERS, rolling_hashes, word_hashes

# Control characters used as sentinel tokens for a repeated bigram and for the end of the text.
_AGAIN, _END = b"\x1a", b"\x03"


@dataclass(frozen=True)
class SubwordHasher:
    """Maps a text to rows of an embedding table with ``2 ** bits`` buckets.

    Tokens are word unigrams, word bigrams, and character n-grams of length ``shortest`` to
    ``longest``, with spaces marking word boundaries.
    """

    bits: int = 17
    shortest: int = 2
    longest: int = 4

    def buckets(self, text: bytes) -> np.ndarray:
        """Return the bucket index of every token in a UTF-8 text. The result is never empty."""
        marked_text = b" ".join([b"", *_mark_repeated_bigrams(text), _END])
        words = word_hashes(marked_text)
        hashes = np.concatenate(
            [words, rolling_hashes(words, 2), *self._character_grams(marked_text)]
        )
        return (hashes >> (64 - self.bits)).view(np.int64)

    def _character_grams(self, text: bytes) -> list[np.ndarray]:
        utf32_bytes = text.decode(errors="replace").encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
        ngram_hashes = []
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for length in range(1, self.longest + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint64(
                MULTIPLIERS[0]
            )
            if length >= self.shortest:
                ngram_hashes.append(hashes)
        return ngram_hashes


def _mark_repeated_bigrams(text: bytes) -> list[bytes]:
    """Split text into words, replacing the second word of each already seen bigram with a sentinel.

    Averaged embeddings could not otherwise capture repetition of out-of-vocabulary words.
    """
    words = text.split()
    bigram_hashes = rolling_hashes(word_hashes(text), 2)
    is_repeat = np.ones(len(bigram_hashes), bool)
    is_repeat[np.unique(bigram_hashes, return_index=True)[1]] = False
    for start in np.flatnonzero(is_repeat).tolist():
        words[start + 1] = _AGAIN
    return words
