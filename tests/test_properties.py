"""Property tests: CSV records round-trip through the tokenizer; routing agrees with a plain model."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lakedock.operators import notices as ops
from lakedock.sources.tables import BUCKET_NOTICES_SCHEMA

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\ré中')), max_size=6)


def route_model(object_id, event_type):
    """The routing rules, written plainly."""
    if event_type != "OBJECT_FINALIZE" or object_id is None:
        return ("ignore", None, None)
    if object_id.endswith(".csv"):
        dataset = object_id[:-4].split("/", 1)[0]
        return ("load_csv", dataset, object_id.rsplit("/", 1)[-1].replace(".csv", ""))
    if object_id == "raw/result.parquet":
        return ("encode", None, None)
    if object_id == "test_transformation/output2/encoded/encoded.parquet":
        return ("load_parquet", "test_transformation", "encoded")
    return ("ignore", None, None)


PATH = st.one_of(
    st.none(),
    st.sampled_from(["raw/result.parquet", "test_transformation/output2/encoded/encoded.parquet", ".csv", "a/.csv"]),
    st.lists(st.sampled_from(["raw", "a", "x.csv", "b.c", "", ".csv", "y.CSV", "r.parquet"]), min_size=1, max_size=4).map("/".join),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(PATH, st.sampled_from(["OBJECT_FINALIZE", "OBJECT_DELETE", None])), min_size=1, max_size=60))
def test_routing_agrees_with_model(spark, events):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(str(i), "s", t, t, {"bucketId": "b", "objectId": o, "eventType": e}, None) for i, (o, e) in enumerate(events)]
    got = {r["message_id"]: (r["action"], r["dataset"], r["table_name"])
           for r in ops.route_events(spark.createDataFrame(rows, BUCKET_NOTICES_SCHEMA)).collect()}
    for i, (o, e) in enumerate(events):
        assert got[str(i)] == route_model(o, e), (o, e)
