"""Adding up per-partition partial results.

Iterative jobs compute one partial vector per partition (a gradient, cluster
sums) with NumPy.  ``Summarizer`` adds them in the JVM as one vector-valued
aggregate, partially on each task and then across tasks, so the driver receives
one vector whatever the number of partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_arrays(partials: DataFrame, col: str = "g") -> np.ndarray:
    """Element-wise sum of an array column."""
    row = partials.select(array_to_vector(col).alias("v")).agg(Summarizer.sum(F.col("v")).alias("s")).first()
    return row.s.toArray()
