"""The language model works on many tokens in little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np

from reviewkit.llm.language_model import ratio_codes


def test_ratios_take_little_memory_beside_the_counts():
    counts = np.arange(1, 400_001)
    tracemalloc.start()
    try:
        codes = ratio_codes(counts, counts, counts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(codes) == len(counts)
    assert peak / len(codes) < 32
