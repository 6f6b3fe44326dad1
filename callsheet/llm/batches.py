"""Arrow rebatching that keeps task memory usage independent of the session's batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays take 10 to 50 times the memory of the input text.
SLICE_BYTES = 2**19


def sanitize_text(column: Column | str = "text") -> Column:
    """Return a Python-safe ``text`` column: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totaling under ``limit`` excluding its last item."""
    bucket_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    )


def rebatch_by_text_size(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of ``text`` each, without splitting any text."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to slices of whole texts as an Arrow UDF with the SQL ``return_type``."""

    def map_slices(texts: pa.Array) -> pa.Array:
        slices = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(batch["text"]) for batch in slices])

    # Mark as nondeterministic so the optimizer does not rerun it for each field access or filter.
    return F.arrow_udf(map_slices, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal integer keys."""
    is_group_start = np.zeros(len(batch), bool)
    is_group_start[:1] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Combine sorted rows into batches of about ``size`` rows, without splitting any group."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            combined = pa.concat_batches(buffer)
            last_group_start = int(find_group_starts(combined, keys)[-1])
            buffer = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)
