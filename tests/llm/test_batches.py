import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm.batches import split_words


@pytest.mark.parametrize("following", [b"\xff", b"\xe2", b" ", b"x"])
@pytest.mark.parametrize("text", ["two words ", " \n", "wide\u3000", ""])
def test_split_words_ignores_buffer_bytes_past_end_of_string(text, following):
    data = text.encode()
    buffers = [
        None,
        pa.py_buffer(np.int32([0, len(data)])),
        pa.py_buffer(data + following * 8),
    ]
    words, counts = split_words(pa.Array.from_buffers(pa.string(), 1, buffers))
    assert words.to_pylist() == text.split()
    assert counts.tolist() == [len(text.split())]
