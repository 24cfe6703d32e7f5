"""Arrow UDFs for recurrences, which window functions cannot express because each step depends on the last.

Spark collects each sequence into an array, and each task processes a batch of arrays in linear time.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SECOND_DIFFERENCE = (1.0, -2.0, 1.0)


def hodrick_prescott(sequences: Column | str, smoothing: float) -> Column:
    """Return the Hodrick-Prescott trend ``t`` of each array ``y``.

    The trend minimises ``|y - t|^2 + smoothing * |second differences of t|^2``.
    """
    return arrow_udf(lambda batch: _solve_trends(batch, smoothing), "array<double>")(
        sequences
    )


def turning_points(
    sequences: Column | str, fall_ratio: float, rise_ratio: float
) -> Column:
    """Return the alternating peaks and troughs of each ``(date, value)`` array, starting with a peak.

    A later value confirms a peak if it is at most ``fall_ratio * peak``, and a trough if it is at least
    ``rise_ratio * trough``.
    """
    return_type = (
        "array<struct<turn_date: date, turn_value: double, confirmed_on: date>>"
    )
    return arrow_udf(
        lambda batch: _find_turning_points(batch, fall_ratio, rise_ratio), return_type
    )(sequences)


def _find_turning_points(
    sequences: pa.Array, fall_ratio: float, rise_ratio: float
) -> pa.Array:
    dates, values = sequences.flatten().flatten()
    values_np = values.to_numpy()
    input_offsets = _offsets(sequences).tolist()
    turn_indices, output_offsets = [], [0]
    for start, end in itertools.pairwise(input_offsets):
        extremum_idx = start
        extremum = -math.inf
        is_rising = True
        for idx, value in enumerate(values_np[start:end].tolist(), start):
            if (
                value <= fall_ratio * extremum
                if is_rising
                else value >= rise_ratio * extremum
            ):
                turn_indices.append((extremum_idx, idx))
                extremum_idx = idx
                extremum = value
                is_rising = not is_rising
            elif value > extremum if is_rising else value < extremum:
                extremum_idx, extremum = idx, value
        output_offsets.append(len(turn_indices))
    extremum_indices, confirmation_indices = (
        np.array(turn_indices, dtype=np.int64).reshape(-1, 2).T
    )
    fields = [
        dates.take(extremum_indices),
        values.take(extremum_indices),
        dates.take(confirmation_indices),
    ]
    turns = pa.StructArray.from_arrays(
        fields, ["turn_date", "turn_value", "confirmed_on"]
    )
    return pa.ListArray.from_arrays(output_offsets, turns)


def _solve_trends(sequences: pa.Array, smoothing: float) -> pa.Array:
    """Solve ``(I + smoothing * D^T D) t = y`` for all sequences at once by linear-time banded elimination.

    Sequences are concatenated into flat arrays. The bands are zero across sequence boundaries, so the systems
    remain independent.
    """
    offsets = _offsets(sequences)
    lengths = np.diff(offsets)
    values = np.append(sequences.flatten().to_numpy(), [0.0, 0.0])
    indices_by_step = [
        offsets[:-1][lengths > step] + step for step in range(lengths.max(initial=0))
    ]

    bands = np.zeros((3, len(values)))
    bands[0] = 1.0
    stencil_starts = np.flatnonzero(
        np.arange(offsets[-1]) + 2 < np.repeat(offsets[1:], lengths)
    )
    for row, left_coef in enumerate(SECOND_DIFFERENCE):
        for band, right_coef in enumerate(SECOND_DIFFERENCE[row:]):
            bands[band, stencil_starts + row] += smoothing * left_coef * right_coef

    diagonal, upper1, upper2 = bands
    for idx in indices_by_step:
        factor1 = upper1[idx] / diagonal[idx]
        factor2 = upper2[idx] / diagonal[idx]
        diagonal[idx + 1] -= factor1 * upper1[idx]
        upper1[idx + 1] -= factor1 * upper2[idx]
        diagonal[idx + 2] -= factor2 * upper2[idx]
        values[idx + 1] -= factor1 * values[idx]
        values[idx + 2] -= factor2 * values[idx]
    for idx in reversed(indices_by_step):
        values[idx] = (
            values[idx] - upper1[idx] * values[idx + 1] - upper2[idx] * values[idx + 2]
        ) / diagonal[idx]
    return pa.ListArray.from_arrays(offsets, values[:-2])


def _offsets(sequences: pa.Array) -> np.ndarray:
    """Return each sequence's start offset in the flattened values, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sequences.value_lengths().to_numpy())])
