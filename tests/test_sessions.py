"""Sessions of a stream equal those of all events at once, however the events arrive."""

import random
from datetime import datetime, timedelta

import pytest
from conftest import assert_matches_sql

from trueledger.streaming import sessions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_match_sql(spark, data_root, scratch_dir, folder):
    df = sessions.stream_event_sessions_query(spark, f"{data_root}/{folder}", root=scratch_dir)
    assert_matches_sql(df, f"{data_root}/{folder}", sessions.STREAM_EVENT_SESSIONS_SQL)


def test_any_order_and_any_batches_give_the_same_sessions(spark, scratch_dir):
    draw, start = random.Random(3), datetime(2024, 1, 1, 22)
    rows = [(k // 2, start + timedelta(minutes=draw.randint(0, 700)), draw.randint(1, 2), draw.choice(["view", "purchase", None])) for k in range(120)]
    rows += [(900, start, 3, "view"), (901, start + timedelta(minutes=60), 3, "view"), (None, start, None, "view"), (902, None, 3, "view")]
    late = [(903, start + timedelta(minutes=30), 3, "purchase")]  # exactly at both limits: joins the two
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    found = []
    for run in range(3):
        draw.shuffle(rows)
        folder = f"{scratch_dir}/{run}"
        for part, chunk in enumerate([rows[:50], rows[50:] + rows[:5]]):
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/events-{part}.parquet")
        before = sessions.stream_event_sessions_query(spark, folder, f"{folder}/out", max_files_per_trigger=1).where("user_id = 3").count()
        spark.createDataFrame(late, schema).write.parquet(f"{folder}/events-late.parquet")
        after = sessions.stream_event_sessions_query(spark, folder, f"{folder}/out").collect()
        assert before == 2 and [(r.events, r.purchases) for r in after if r.user_id == 3] == [(3, 1)]
        found.append(sorted(map(tuple, after)))
    assert found[0] == found[1] == found[2]
