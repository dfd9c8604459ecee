"""The trending stream gives the same ranking however its hits arrive."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from shelfwise.sources.tables import published
from shelfwise.streaming import trending
from tests.helpers import spark_rows


def expected_ranking(hits) -> list[tuple]:
    visits = defaultdict(set)
    for visit, time, product in hits:
        if visit and product:
            visits[time.date(), product].add(visit)
    by_day = defaultdict(list)
    for (day, product), seen in visits.items():
        by_day[day].append((-len(seen), product))
    return [(day, rank, product, -n) for day, found in by_day.items() for rank, (n, product) in enumerate(sorted(found)[:10], 1)]


def test_late_and_repeated_hits_correct_the_ranking_across_restarts(spark, scratch):
    draw = random.Random(3)  # made-up hits on 14 products over three days
    hits = [(draw.choice([None, *"abcdefgh"]), dt.datetime(2024, 5, draw.randint(1, 3), draw.choice([0, 23]), 59, 59, 999999),
             draw.choice([None, *map(str, range(14))])) for _ in range(260)]
    source = f"{scratch}/hits"
    arrivals = [hits[:90], hits[60:170], [], hits[150:] + hits[:20]]
    for k, part in enumerate(arrivals):
        rows = [(visit, time.replace(tzinfo=dt.timezone.utc), None, None, product, None, None, None, None, None) for visit, time, product in part]
        spark.createDataFrame(rows, trending.HIT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(trending.HIT_SCHEMA).parquet(source)
        trending.start_trending_stream(stream, f"{scratch}/counts", f"{scratch}/ranking", f"{scratch}/state").awaitTermination()
        seen = [hit for arrived in arrivals[:k + 1] for hit in arrived]
        ranking = published(spark, f"{scratch}/ranking", trending.RANKING_SCHEMA).select("day", "rank", "product_id", "visits")
        assert spark_rows(ranking) == sorted(expected_ranking(seen), key=repr)


def test_nothing_is_published_without_hits(spark, scratch):
    assert published(spark, f"{scratch}/none", trending.RANKING_SCHEMA).count() == 0
