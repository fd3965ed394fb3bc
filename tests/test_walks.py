"""Test the integer array packing used to batch random walks."""

from __future__ import annotations

import numpy as np
import pytest
from reelreach.operators.packs import pack, unpack


@pytest.mark.parametrize(
    "values", [[], [0], [255, 256, 2**40], [-(2**63), -1, 2**63 - 1]]
)
def test_pack_unpack_round_trip_preserves_values(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values
