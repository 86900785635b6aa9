"""Embedding vectors as whole numbers, so that scores and distances between them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
#: Components beyond this, after scaling, count as this, so that sums of products fit in 64 bits.
LIMIT = 1 << 26


def usable(vector: Column) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """One row for each vector, holding floor(256 * x) of its components; shorter vectors end in zeros."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), sizes.max(initial=0)), np.int32)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.clip(values, -LIMIT, LIMIT)
    return rows
