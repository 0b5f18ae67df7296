"""Count-min sketches built per partition and merged by block, never held whole by a task that builds one.

A sketch has ``rows`` rows of ``2 ** bits`` cells. Each task writes the cells it
touched as sorted lists per block of cells; blocks are merged in parallel and
reduced to one bit per cell, set when the cell's count reaches ``least``. Those
bits (``rows * 2 ** bits / 8`` bytes, whatever the corpus size) are all that
the driver receives and tasks read. A hash whose true count reaches ``least``
always finds its bits set; others may too, so users check what is let through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BITS = 20
FLUSH = 1 << 21  # hashes held by a building task before it writes their cells
_ROW_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD, 0xD6E8FEB86659FD93)


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes * np.uint64(_ROW_FACTORS[row])) >> np.uint64(64 - bits)).astype(np.uint32)


def _partial(hashes: np.ndarray, rows: int, bits: int, least: int) -> pa.RecordBatch:
    """The cells of these hashes, each repeated up to ``least`` times, as one row per block."""
    blocks, lists = [], []
    for row in range(rows):
        found = np.sort(cells(hashes, row, bits))
        keep = np.ones(len(found), bool)
        keep[least:] = found[least:] != found[:-least]
        found = found[keep]
        cuts = np.searchsorted(found, np.arange(1, 1 << (bits - BLOCK_BITS), dtype=np.uint64) << np.uint64(BLOCK_BITS))
        for block, part in enumerate(np.split(found & np.uint32((1 << BLOCK_BITS) - 1), cuts)):
            if len(part):
                blocks.append(row << (bits - BLOCK_BITS) | block)
                lists.append(part.tobytes())
    return pa.record_batch([pa.array(blocks, pa.int32()), pa.array(lists, pa.binary())], ["block", "cells"])


def merged_bits(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], rows: int = 2,
                bits: int = 27, least: int = 2) -> np.ndarray:
    """Bits of the cells that ``least`` or more hashes fall into, as ``rows`` packed arrays.

    ``hashes_of`` yields the 64-bit hashes of a batch of ``df``.
    """
    def build(batches):
        held, count = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                count += len(hashes)
                if count >= FLUSH:
                    yield _partial(np.concatenate(held), rows, bits, least)
                    held, count = [], 0
        if held:
            yield _partial(np.concatenate(held), rows, bits, least)

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, listed in zip(batch["block"].to_pylist(), batch["cells"]):
                total = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
                found, times = np.unique(np.frombuffer(listed.as_buffer(), np.uint32), return_counts=True)
                total[found] = np.minimum(total[found] + times, least)
        for block, total in counts.items():
            yield pa.record_batch([pa.array([block], pa.int32()),
                                   pa.array([np.packbits(total >= least).tobytes()], pa.binary())], ["block", "set"])

    merged = (df.mapInArrow(build, "block int, cells binary").repartition("block")
              .mapInArrow(merge, "block int, set binary"))
    out = np.zeros((rows << (bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, part in merged.collect():
        out[block] = np.frombuffer(part, np.uint8)
    return out.reshape(rows, -1)


def passing(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set in every row."""
    found = np.ones(len(hashes), bool)
    for row, packed in enumerate(bitmap):
        at = cells(hashes, row, (len(packed) * 8).bit_length() - 1)
        found &= (packed[at >> np.uint32(3)] >> (np.uint32(7) - (at & np.uint32(7)))) & 1 == 1
    return found
