"""Process text in size-limited Arrow batches and access each batch's Unicode code points."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weirlake.llm.ragged import lengths_to_offsets, slice_by_budget

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` to wide rows. If no Arrow batch size is set, set a small one for the rest of the session.

    At Spark's default of 64 MB, the JVM and Python buffers use a few hundred MB of off-heap memory per task.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES * 15 // 8))
    return df.mapInArrow(func, schema)


def split_batches_by_bytes(
    batches: Batches, column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `size` bytes per batch; an oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[row_slice]


class CodePointBuffer:
    """A flat array of the code points of multiple texts, each terminated by a newline."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self._present = np.flatnonzero(np.bincount(self.codes))

    def mapped(self, rule: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through `rule`, calling it once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, dtype)
        lookup_table[self._present] = [
            rule(chr(code_point)) for code_point in self._present
        ]
        return lookup_table.take(self.codes)

    def folded(self) -> np.ndarray:
        """Return the case-folded code points."""
        return self.mapped(_casefold_code_point, np.uint32)


def _casefold_code_point(character: str) -> int:
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])
