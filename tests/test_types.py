"""Type inference over text columns, on values made up for the test."""

from datetime import date

import pytest

from trueledger.operators.types import TYPES, infer_types, parse_strictly
from trueledger.plans.deliveries import load_with_inferred_types
from trueledger.sources import LayerStore, csv_sink

#: Values and the types that they fit besides string.
FITS = {
    "7": {"int", "bigint", "double"}, "+7": {"int", "bigint", "double"}, "-2147483649": {"bigint", "double"},
    "007": {"int", "bigint", "double"}, "9223372036854775808": {"double"}, "1.": {"double"}, ".5e3": {"double"},
    "1.5\n": set(), "2024-02-29\n": set(), "2024-02-29\u2028": set(), "true\n": set(),
    "NaN": set(), "1e999": set(), "12d": set(), "1,5": set(), " 7": set(), "7\n": set(), "7 ": set(), "": set(),
    "2024-02-29": {"date", "timestamp"}, "2023-02-29": set(), "2024-1-1": set(), "2024-02-29T23:59:59": {"timestamp"},
    "2024-02-29 00:00:00.5Z": {"timestamp"}, "2024-02-29T24:00:00": set(), "2024-02-29Z": set(), "2024-02-29T10:00": set(),
    "2023-02-29T10:00:00": set(), "TRUE": {"boolean"}, "false": {"boolean"}, "yes": set(), "٣": set(),
}


@pytest.mark.parametrize("parts", [1, 7])
def test_misfits_of_every_type(spark, parts):
    texts = spark.createDataFrame([(t, None) for t in [*FITS, *FITS, None]], "a string, b string").repartition(parts)
    found = {(r.column, r.type): (r.misfits, r.smallest_misfit, r.inferred) for r in infer_types(texts).collect()}
    for name in TYPES[:-1]:
        wrong = [t for t, fits in FITS.items() if name not in fits]
        assert found["a", name] == (2 * len(wrong), min(wrong), False), name
        assert found["b", name] == (0, None, False)
    assert found["a", "string"] == found["b", "string"] == (0, None, True)


def test_typed_values(spark):
    day = spark.createDataFrame([("2024-02-29",), ("2024-02-29T01:02:03.000004Z",)], "t string")
    got = [r[0] for r in day.select(parse_strictly(day.t, "timestamp").cast("string")).collect()]
    assert got == ["2024-02-29 00:00:00", "2024-02-29 01:02:03.000004"]


def test_deliveries_are_stored_with_the_types_found(spark, scratch_dir):
    rows = [(1, "2024-01-01", "x, y"), (None, None, ""), (3_000_000_000, "2024-01-02", None)]
    csv_sink(spark.createDataFrame(rows, "id long, day string, note string"), f"{scratch_dir}/csv", rows_per_file=1)
    for _ in range(2):  # a second load replaces the first
        report = load_with_inferred_types(spark, {"feed": f"{scratch_dir}/csv"}, scratch_dir)
        assert report.count() == 3 * len(TYPES)
    stored = LayerStore(scratch_dir).read(spark, "inferred", "feed")
    assert [t for _, t in stored.dtypes] == ["bigint", "date", "string"]
    want = {(1, date(2024, 1, 1), "x, y"), (None, None, ""), (3_000_000_000, date(2024, 1, 2), None)}
    assert {tuple(r) for r in stored.collect()} == want and stored.count() == 3
