"""Build zstandard dictionaries for toxic and non-toxic text, and score text windows with them.

Toxic documents differ from non-toxic ones in only a few words. The built-in zstandard trainer keeps
frequent content, so it produces two similar dictionaries whose difference is mostly noise. This
module selects words by comparing class frequencies instead. The ``ordinary`` dictionary holds common
non-toxic words and those that resemble toxic ones. The ``toxic`` one adds words typical of toxic text.
"""

from typing import NamedTuple

import numpy as np
import zstandard

_MIN_MATCH_LENGTH = 5

# Thresholds for a word to count as typical of toxic text: its toxic to non-toxic frequency ratio,
# and its log-likelihood ratio against the null hypothesis of equal frequency.
_MIN_RATIO = 8
_MIN_EVIDENCE = 7

_MAX_TYPICAL_WORDS = 8000
_MAX_COMMON_WORDS = 2000
_MAX_LOOKALIKES = 6000

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)

# zstandard stores short inputs uncompressed and skips match search in the last bytes of any input.
_PADDING = b"\x01" * 24


class Dictionaries(NamedTuple):
    """Raw content of both dictionaries. Shared content is at the same offset in each."""

    ordinary: bytes
    toxic: bytes


def plain_words(text: str) -> list[bytes]:
    """Split text into lowercase words on ASCII whitespace and punctuation."""
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def train_dictionaries(
    words: list[bytes],
    toxic_counts: np.ndarray,
    ordinary_counts: np.ndarray,
    toxic_fraction: float,
) -> Dictionaries:
    """Train both dictionaries from per-word counts in toxic and non-toxic documents.

    ``toxic_fraction`` is the fraction of the total count over all words that is from toxic documents.
    """
    padded_words = np.array([b" %s " % word for word in words], object)
    expected = np.outer(
        [toxic_fraction, 1 - toxic_fraction], toxic_counts + ordinary_counts
    )
    observed = np.array([toxic_counts, ordinary_counts])
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    llr = (observed * np.log(ratios)).sum(axis=0)
    exceeds_ratio = (
        toxic_counts * (1 - toxic_fraction)
        > _MIN_RATIO * ordinary_counts * toxic_fraction
    )
    toxic_indices = _top_k_indices(
        llr * (exceeds_ratio & (llr >= _MIN_EVIDENCE)), _MAX_TYPICAL_WORDS
    )

    weights = np.where(exceeds_ratio, 0, ordinary_counts)
    common_indices = _top_k_indices(weights, _MAX_COMMON_WORDS)
    weights[common_indices] = 0
    toxic_ngrams = {
        ngram for word in padded_words[toxic_indices] for ngram in _byte_ngrams(word)
    }
    ngram_overlap = np.array(
        [len(toxic_ngrams.intersection(_byte_ngrams(word))) for word in padded_words],
        int,
    )
    lookalike_indices = _top_k_indices(weights * ngram_overlap**3, _MAX_LOOKALIKES)

    toxic_content = bytes(8) + b"".join(padded_words[toxic_indices])
    shared_content = b"".join(
        [*padded_words[lookalike_indices], *padded_words[common_indices]]
    ) + bytes(8)
    return Dictionaries(
        ordinary=bytes(len(toxic_content)) + shared_content,
        toxic=toxic_content + shared_content,
    )


class WindowCompressor:
    """Compresses each window of a text with both dictionaries."""

    def __init__(self, dictionaries: Dictionaries, window_words: int):
        self._window_words = window_words
        self._ordinary, self._toxic = (
            _create_compressor(content).compress for content in dictionaries
        )

    def savings(self, text: str) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        words = plain_words(text)
        window_size = self._window_words
        chunks = (
            words[start : start + window_size]
            for start in range(0, len(words), window_size)
        )
        windows = [b" ".join([b"", *chunk, _PADDING]) for chunk in chunks]
        ordinary_sizes = np.fromiter(
            map(len, map(self._ordinary, windows)), int, len(windows)
        )
        return ordinary_sizes - np.fromiter(
            map(len, map(self._toxic, windows)), int, len(windows)
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` positive scores, highest last, where matches cost least."""
    indices = np.argsort(scores, kind="stable")[-k:]
    return indices[scores[indices] > 0]


def _byte_ngrams(word: bytes) -> list[bytes]:
    return [
        word[start : start + _MIN_MATCH_LENGTH]
        for start in range(len(word) - _MIN_MATCH_LENGTH + 1)
    ]


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        min_match=_MIN_MATCH_LENGTH,
        window_log=20,
        hash_log=17,
        chain_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
