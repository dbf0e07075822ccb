import pyarrow as pa

from contrail.llm.texts import slices


def test_slices_hold_every_row_once():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(a, b))}) for a, b in [(0, 2500), (2500, 2500), (2500, 2507)]]
    cut = list(slices(iter(batches)))
    assert [len(b) for b in cut] == [1000, 1000, 500, 7]
    assert [n for b in cut for n in b.column(0).to_pylist()] == list(range(2507))
