"""Rows that the corpus tests build; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "ra", "so", "ti") for b in ("n", "rk", "st", "va", "xo")]


@pytest.fixture
def prose():
    """A function that writes ``n`` made-up words from a seed."""
    def write(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    return write
