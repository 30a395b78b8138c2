"""How the work of finding repeats is spread.  The text is made up for the test."""

import numpy as np
import pyarrow as pa

from forecourt.llm import repeated_text


def test_segments_are_dealt_evenly():
    text = np.random.default_rng(3).integers(97, 123, 200_000, np.uint8).tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], names=["doc", "t"])
    sizes = [len(size) for packed in repeated_text._anchors(10)([batch]) for size in packed["strings"].to_pylist()]
    assert len(sizes) == 10 and max(sizes) < 1.5 * sum(sizes) / 10
