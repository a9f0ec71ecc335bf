"""Linear recurrences, which window functions cannot express because each row depends on the previous result."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def compose_affine_steps(steps: DataFrame) -> DataFrame:
    """Compose each step `x -> factor * x + term` with all preceding steps in its group (an inclusive prefix scan).

    `steps` must come directly from the window that assigned each group's 1-based `step_number`, so that groups
    are contiguous and sorted. Rows are streamed in Arrow batches, with only one batch in memory at a time.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_factor, carry_term = 1.0, 0.0
        for batch in filter(len, batches):
            factor, term, step_number = (
                np.array(batch[name]) for name in ("factor", "term", "step_number")
            )
            if step_number[0] > 1:
                term[0] += factor[0] * carry_term
                factor[0] *= carry_factor

            # Hillis-Steele scan: each pass doubles the number of steps composed into a row.
            preceding_in_batch = np.minimum(step_number - 1, np.arange(len(batch)))
            stride = 1
            while (indices := np.flatnonzero(preceding_in_batch >= stride)).size:
                term[indices] += factor[indices] * term[indices - stride]
                factor[indices] *= factor[indices - stride]
                stride *= 2

            carry_factor, carry_term = factor[-1], term[-1]
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "factor": factor,
                "term": term,
            }
            yield pa.RecordBatch.from_pydict(columns, schema=batch.schema)

    return steps.mapInArrow(scan_partition, steps.schema)
