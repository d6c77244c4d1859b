"""Laws of the type-2 history on generated change logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimsmith.operators.scd2 import scd2
from claimsmith.streaming.history import HistoryTable
from claimsmith.streaming.store import Warehouse

changes_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 12), st.integers(0, 2), st.sampled_from(["a", "b", None])),
    min_size=1, max_size=30,
)


def _df(spark, rows):
    data = [(k, t, f"f{t:02d}", n, v) for k, t, n, v in rows]
    return spark.createDataFrame(data, "k int, t int, file_name string, line_no int, v string")


def _history(df):
    return scd2(df, ["k"], "t", ["v"], tiebreak=["file_name", "line_no"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=changes_strategy)
def test_intervals_touch_and_one_is_open(spark, rows):
    versions = sorted(((r.k, r.valid_from, r.valid_to, r.v) for r in _history(_df(spark, rows)).collect()),
                      key=lambda x: (x[0], x[1]))
    by_key = {}
    for k, start, end, v in versions:
        by_key.setdefault(k, []).append((start, end, v))
    assert set(by_key) == {k for k, *_ in rows}
    for k, vs in by_key.items():
        assert [e for _, e, _ in vs].count(None) == 1 and vs[-1][1] is None
        for (s1, e1, v1), (s2, _, v2) in zip(vs, vs[1:]):
            assert e1 == s2 and s1 < s2 and v1 != v2


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=changes_strategy, cuts=st.lists(st.integers(0, 12), max_size=3), reverse=st.booleans())
def test_incremental_history_equals_batch(spark, tmp_path_factory, rows, cuts, reverse):
    df = _df(spark, rows)
    batch = sorted(map(repr, _history(df).select("k", "v", "valid_from", "valid_to").collect()))
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    table = HistoryTable(wh, "h", ["k"], "t", ["v"], tiebreak=["file_name", "line_no"], buckets=4)
    bounds = sorted(set(cuts)) + [13]
    slices, lo = [], -1
    for hi in bounds:
        slices.append(df.filter((df.t > lo) & (df.t <= hi)))
        lo = hi
    for i, part in enumerate(reversed(slices) if reverse else slices):
        table.apply(part, i)
    got = sorted(map(repr, table.read().select("k", "v", "valid_from", "valid_to").collect()))
    assert got == batch
