"""Word and hash helpers shared by the text operators."""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does that on pure ASCII and is much faster there."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def chain_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row over the columns, in order."""
    acc = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        acc = (acc ^ column) * _MIX
        acc ^= acc >> _SHIFT
    return acc


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is one
    shingle; a text without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    return np.unique(chain_hashes([hashes[k : k + n] for k in range(width)]))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]
