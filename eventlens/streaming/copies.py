"""Removal of copies from a message stream, with little state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.model import MESSAGE_SCHEMA

#: Offsets that share one state row. Smaller blocks spread a backlog over more tasks.
BLOCK = 1 << 12


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The stream without messages whose topic, partition and offset it had before.

    The state of a block of offsets is the runs of offsets seen in it, usually a single
    one, so state grows with the gaps and not with the messages.
    """
    columns = MESSAGE_SCHEMA.names

    # Defined here so that it reaches executors that don't have this package.
    def new_ones(key: tuple[str, int, int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """The rows of one block whose offsets are in none of its runs, which then take them in."""
        seen = np.zeros(BLOCK + 2, np.int8)  # one place before the block and one after it stay free
        for first, end in np.frombuffer(state.get[0], np.int32).reshape(-1, 2) if state.exists else ():
            seen[first:end] = 1
        for rows in parts:
            place = (rows["offset"] - key[2] * BLOCK + 1).to_numpy()
            new = (seen[place] == 0) & ~rows["offset"].duplicated().to_numpy()
            seen[place] = 1
            yield rows.loc[new, columns]
        state.update(((np.flatnonzero(np.diff(seen)) + 1).astype(np.int32).tobytes(),))

    blocks = messages.withColumn("block", F.floor(F.col("offset") / BLOCK).cast("long")).groupBy("topic", "partition", "block")
    return blocks.applyInPandasWithState(new_ones, MESSAGE_SCHEMA, "runs binary", "append", GroupStateTimeout.NoTimeout)
