"""Deterministic random draws derived from a seed and a row's key columns.

Unlike `rand(seed)`, they are independent of partitioning, and a task retried after executor loss
produces the same values.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# The increment and the (shift, multiplier) stages of the SplitMix64 generator.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STAGES = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def random_key(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a pseudorandom 64-bit integer."""
    return F.xxhash64(F.lit(seed), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform draw from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_key(seed, *key_cols), 12) + 0.5) / 2.0**52


def draw_uniform(keys: np.ndarray, draw_idx: int | np.ndarray) -> np.ndarray:
    """Return uniform draw `draw_idx` in (0, 1) for each `random_key`. Runs on executors."""
    steps = np.atleast_1d(draw_idx).astype(np.uint64) + np.uint64(1)
    state = keys.view(np.uint64) + steps * np.uint64(SPLITMIX_INCREMENT)
    for shift, multiplier in SPLITMIX_STAGES:
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return ((state >> np.uint64(12)) + 0.5) / 2.0**52


def draw_normal(keys: np.ndarray, draw_idx: int | np.ndarray) -> np.ndarray:
    """Return standard normal draws by applying the Box-Muller transform to `draw_uniform`."""
    radius = np.sqrt(-2 * np.log(draw_uniform(keys, 2 * draw_idx)))
    return radius * np.cos(2 * np.pi * draw_uniform(keys, 2 * draw_idx + 1))
