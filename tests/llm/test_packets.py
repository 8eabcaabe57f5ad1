"""Tests for lossless packet serialization and bounded peak memory on large packets."""

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gaugeline.llm.packets import pack, unpack

NUMBERS = st.one_of(
    st.integers(0, 300), st.integers(2**24 - 3, 2**24 + 1), st.integers(0, 2**64 - 1)
)
RECORDS = arrays(
    np.uint64, st.tuples(st.integers(1, 4), st.integers(0, 20)), elements=NUMBERS
)


def measure_peak_bytes(func, arg) -> int:
    tracemalloc.start()
    try:
        func(arg)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@settings(deadline=None, database=None)
@given(RECORDS, st.booleans(), st.sampled_from("CF"))
def test_records_round_trip_without_mutating_input(records, keyed, layout):
    input_records = records.copy(order=layout)
    assert np.array_equal(unpack(pack(input_records, keyed)), records)
    assert np.array_equal(input_records, records)


def test_pack_and_unpack_peak_memory_is_under_twice_the_data_size():
    records = np.random.default_rng(0).zipf(1.3, (4, 200_000)).astype(np.uint64)
    assert measure_peak_bytes(pack, records) < 2 * records.nbytes
    assert measure_peak_bytes(unpack, pack(records)) < 2 * records.nbytes
