"""Induced suffix sorting against direct search."""

import numpy as np
import pytest

from carelake.llm.suffixes import least_owner


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_least_owner_equals_direct_search(letters):
    random = np.random.default_rng(letters)
    for _ in range(60):
        window, count = int(random.integers(2, 9)), int(random.integers(1, 12))
        lengths, owners = random.integers(window, 40, count), random.integers(0, 9, count)
        strings = [bytes(random.integers(97, 97 + letters, n).astype(np.uint8)) for n in lengths]
        least: dict[bytes, int] = {}
        windows = [(text[k:k + window], owner) for text, owner in zip(strings, owners.tolist())
                   for k in range(len(text) - window + 1)]
        for text, owner in windows:
            least[text] = min(owner, least.get(text, owner))
        found = least_owner(np.frombuffer(b"".join(strings), np.uint8), lengths, owners, window)
        assert found.tolist() == [least[text] for text, _ in windows]


def test_long_runs_of_every_byte():
    strings = [bytes([value]) * 3000 for value in (0, 97, 255)] * 2
    found = least_owner(np.frombuffer(b"".join(strings), np.uint8), np.full(6, 3000), np.arange(6), 50)
    assert found.reshape(6, -1).min(1).tolist() == found.reshape(6, -1).max(1).tolist() == [0, 1, 2, 0, 1, 2]
