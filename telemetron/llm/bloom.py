"""Blocked Bloom filters of 64-bit hashes: a small, bounded stand-in for a large set of keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.session import ensure_python_workers_import

_BITS = 6  # set in one 64-bit block for each key
_PIECE = 1 << 14  # blocks that one task puts together


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that a key sets in its block, from the upper part of its hash."""
    upper, mask = hashes >> np.uint64(28), np.zeros(len(hashes), dtype=np.uint64)
    for k in range(_BITS):
        mask |= np.uint64(1) << ((upper >> np.uint64(6 * k)) & np.uint64(63))
    return mask


def bloom_filter(keys: DataFrame, bits_per_key: int = 16, max_blocks: int = 1 << 22) -> np.ndarray:
    """Blocks of a Bloom filter of the 64-bit hashes in the only column of ``keys``.

    Tasks make finished pieces of the filter, so the driver receives ``max_blocks`` blocks of 8
    bytes at most, however many keys there are.  With more keys than fit well, more false hits reach the
    exact join behind the filter; none is lost.
    """
    ensure_python_workers_import(keys.sparkSession)
    name = keys.columns[0]
    wanted = max(1, keys.count() * bits_per_key // 64)
    blocks = min(max_blocks, 1 << (wanted - 1).bit_length())

    def fill(batches):
        for frame in batches:
            hashes = frame[name].to_numpy().astype(np.int64).view(np.uint64)
            block = (hashes & np.uint64(blocks - 1)).astype(np.int64)
            yield pd.DataFrame({"piece": block // _PIECE, "block": block % _PIECE, "bits": _bits(hashes).view(np.int64)})

    def join(key: tuple, filled: pd.DataFrame) -> pd.DataFrame:
        piece = np.zeros(min(blocks, _PIECE), dtype=np.uint64)
        piece[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        return pd.DataFrame({"piece": [key[0]], "bits": [piece.tobytes()]})

    pieces = (keys.mapInPandas(fill, "piece long, block long, bits long").groupBy("piece", "block")
              .agg(F.bit_or("bits").alias("bits")).groupBy("piece").applyInPandas(join, "piece long, bits binary"))
    out = np.zeros(blocks, dtype=np.uint64)
    for piece, bits in pieces.collect():
        out[piece * _PIECE:(piece + 1) * _PIECE] = np.frombuffer(bits, dtype=np.uint64)
    return out


def may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the filter."""
    bits = _bits(hashes)
    return blocks[(hashes & np.uint64(len(blocks) - 1)).astype(np.int64)] & bits == bits
