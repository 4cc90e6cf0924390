"""The aids that operators share inside their tasks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsieve.llm.arrays import chunk_by_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=30), max_size=20), st.integers(1, 60))
def test_portions_hold_every_text_once_and_whole_within_their_bound(texts, n_bytes):
    column = pa.array(texts, pa.string())
    parts = [column[some].to_pylist() for some in chunk_by_bytes(column, n_bytes)]
    assert [text for part in parts for text in part] == texts
    assert all(
        part and sum(len((text or "").encode()) for text in part[:-1]) < n_bytes
        for part in parts
    )
