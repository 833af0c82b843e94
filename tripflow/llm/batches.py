"""Arrow batches cut to a bounded amount of text, for operators that work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that an operator holds in unpacked form; a longer text is a batch of its own.
TEXT_BYTES = 4 << 20


def by_text(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXT_BYTES`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and held + size > TEXT_BYTES:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)
