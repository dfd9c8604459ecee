"""Sessions of visits are the same however their hits arrive."""

from __future__ import annotations

import datetime as dt
import random

from shelfwise.sources.tables import published
from shelfwise.streaming import trending, visit_sessions
from tests.helpers import rows_of, spark_rows

IDLE = dt.timedelta(minutes=30)


def expected_sessions(hits) -> list[tuple]:
    found = []
    for visit, time, product in sorted({h for h in hits if h[0]}, key=lambda h: (h[0], h[1])):
        if not found or found[-1][0] != visit or time - found[-1][2] >= IDLE:
            found.append([visit, time, time, 0, set()])
        found[-1][2] = time
        found[-1][3] += 1
        found[-1][4] |= {product} - {None}
    return rows_of((*f[:4], len(f[4])) for f in found)


def test_late_and_repeated_hits_lengthen_and_join_sessions_across_restarts(spark, scratch):
    draw = random.Random(5)  # made-up hits around midnight, many exactly half an hour apart or a microsecond less
    start = dt.datetime(2024, 5, 1, 20)
    hits = [(draw.choice([None, *"abc"]), start + draw.randint(0, 16) * IDLE - dt.timedelta(microseconds=draw.randint(0, 1)),
             draw.choice([None, "1", "2", "3"])) for _ in range(90)]
    hits += [("long", start + k * dt.timedelta(minutes=29), str(k % 7)) for k in range(60)]
    draw.shuffle(hits)
    arrivals = [hits[:60], hits[40:110], hits[100:] + hits[:20]]
    for k, part in enumerate(arrivals):
        rows = [(visit, time.replace(tzinfo=dt.timezone.utc), None, None, product, None, None, None, None, None) for visit, time, product in part]
        spark.createDataFrame(rows, trending.HIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/hits")
        stream = spark.readStream.schema(trending.HIT_SCHEMA).parquet(f"{scratch}/hits")
        visit_sessions.start_session_stream(stream, f"{scratch}/log", f"{scratch}/state").awaitTermination()
        log = published(spark, f"{scratch}/log", visit_sessions.LOG_SCHEMA)
        sessions = visit_sessions.join_half_hours(visit_sessions.current_half_hours(log))
        assert spark_rows(sessions) == expected_sessions([hit for arrived in arrivals[:k + 1] for hit in arrived])
