"""Tests that cached training blocks store each constant input only once."""

from __future__ import annotations

import numpy as np
import pytest

from rankfold.models.shard import pack_block, unpack_shards
from rankfold.operators.features import FeatureLayout


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_constant_inputs_are_compressed_losslessly(dtype):
    values = np.full((6, 1000), [[2010], [0], [-3.9], [0.003], [0], [np.nan]], dtype)
    values[1], values[4, ::2] = np.arange(1000), -0.0
    blocks = [
        pack_block(3, values[:, :999]),
        pack_block(3, values[:, 999:]),
        pack_block(4, np.asfortranarray(values)),
    ]
    assert blocks[0].nbytes < 2 * values[0].nbytes + 100
    shards = list(unpack_shards(blocks, FeatureLayout(), dtype))
    assert [(shard.number, shard.values.tobytes()) for shard in shards] == [
        (shard_id, values.tobytes()) for shard_id in (3, 4)
    ]
