"""Helpers for the Python code that runs inside tasks, on Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_LENGTH = 2**21


def slices(values: pa.Array, length: int = _SLICE_LENGTH) -> Iterator[slice]:
    """Cut an array of texts or lists into stretches of about ``length`` bytes or elements.

    A kernel that takes one stretch at a time needs memory for that, or for the longest single row.
    """
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(measure(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // length, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def to_python_values(values: pa.Array) -> list | np.ndarray:
    """The array's values as Python objects; texts take a much faster way than `to_pylist`."""
    if pa.types.is_binary(values.type):
        return values.to_numpy(zero_copy_only=False)
    return values.to_pylist()


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, include_initial=True), values
    )


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """For each element of the flattened lists, the number of its list."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def make_batch_udf(
    function: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """A column function that applies ``function`` to the rows of each Arrow batch.

    The first argument should be the largest. Where it is null, the result is null.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for rows in slices(columns[0]):
            arguments = zip(*(to_python_values(column[rows]) for column in columns))
            results = [None if row[0] is None else function(*row) for row in arguments]
            parts.append(pa.array(results, arrow_type))
        return pa.concat_arrays(parts)

    return F.arrow_udf(apply, result_type)
