"""Property tests of the upsert: a pure-Python model, replay, order and partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loomgraph.operators.merge import upsert

keys = st.integers(min_value=0, max_value=6)
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
stored_rows = st.dictionaries(keys, st.tuples(values, st.integers(0, 9)), max_size=6)
batch_rows = st.lists(st.tuples(keys, values), max_size=10)


def model(stored, batch):
    """Expected table: last batch row per key in (x asc, nulls first) order wins;
    y (absent from the batch) survives or is null for new keys."""
    out = {k: (x, y) for k, (x, y) in stored.items()}
    last = {}
    for k, x in batch:
        cur = last.get(k, "__none__")
        rank = (x is not None, x or "")
        if cur == "__none__" or rank >= (cur is not None, cur or ""):
            last[k] = x
    for k, x in last.items():
        out[k] = (x, out[k][1] if k in out else None)
    return sorted((k, x, y) for k, (x, y) in out.items())


def as_rows(df):
    return sorted((r.key, r.x, r.y) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=stored_rows, batch=batch_rows, parts=st.integers(1, 4))
def test_upsert_matches_model_and_ignores_layout(spark, stored, batch, parts):
    existing = spark.createDataFrame([(k, x, y) for k, (x, y) in stored.items()],
                                     "key int, x string, y int")
    frame = spark.createDataFrame(batch, "key int, x string")
    expected = model(stored, batch)
    assert as_rows(upsert(existing, frame, ["key"])) == expected
    shuffled = spark.createDataFrame(list(reversed(batch)), "key int, x string").repartition(parts)
    once = upsert(existing.repartition(parts), shuffled, ["key"])
    assert as_rows(once) == expected
    again = upsert(spark.createDataFrame(once.collect(), once.schema), frame, ["key"])
    assert as_rows(again) == expected
    assert len({k for k, _, _ in expected}) == len(expected)
