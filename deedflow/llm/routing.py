"""Route packets to any number of buckets while limiting each task's fan-out to a few hundred.

On a large corpus, splitting a task's records into one packet per bucket would degenerate to one packet per record.
Instead, the bucket id is resolved one digit at a time, with one shuffle per digit, as in a butterfly network.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_TASKS = 100_000


class ButterflyRouter:
    """Router over at least ``min_buckets`` buckets, whose ids have ``levels`` digits in a radix of at most ``fan_out``."""

    def __init__(self, min_buckets: float, fan_out: int) -> None:
        self.levels = max(math.ceil(math.log(min_buckets, fan_out)), 1)
        self.fan = min(math.ceil(min_buckets ** (1 / self.levels)), fan_out)
        self.buckets = self.fan**self.levels

    def unit(self, level: int) -> int:
        """Return the place value of the digit resolved at ``level``. Level 1 is the most significant."""
        return self.fan ** (self.levels - level)

    def receivers(self, buckets: np.ndarray, sender: int, level: int) -> np.ndarray:
        """Return the next hop for each of ``buckets``: the sender id with this level's digit set to the bucket's."""
        place_value = self.unit(level)
        base_id = sender % self.buckets - sender // place_value % self.fan * place_value
        return (base_id + buckets // place_value % self.fan * place_value).astype(
            np.int32
        )


def apply_by_receiver(
    packets: DataFrame,
    num_tasks: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group packets by ``receiver`` and apply ``func`` to each group, using about ``num_tasks`` tasks."""
    grouped = packets.repartitionById(min(num_tasks, _MAX_TASKS), "receiver").groupBy(
        "receiver"
    )
    return grouped.applyInArrow(lambda table: func(table), schema)
