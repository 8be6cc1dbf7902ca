"""Histories of videos and workers, held against plain searches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from mediatag.operators.periods import best_division, steady_periods
from mediatag.plans.catalogue import settled_categories
from mediatag.plans.timelines import bursts_of, categories_at
from mediatag.schemas import EXTRACTION_ATTEMPTS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_bursts_cross_hours_and_keep_exact_gaps(spark):
    rng = random.Random(1)
    rows = [(7, f"h{i}", T0 + dt.timedelta(minutes=9 * i)) for i in range(400)]
    rows += [(8, "a", T0), (8, "a", T0 - dt.timedelta(minutes=5)), (8, "b", T0 + dt.timedelta(minutes=5)),
             (8, "c", T0 + dt.timedelta(minutes=15, microseconds=1)), (8, "d", T0 + dt.timedelta(minutes=15, microseconds=1))]
    rows += [(9, f"r{i}", T0 + dt.timedelta(seconds=rng.randrange(400_000))) for i in range(900)]
    found = bursts_of(spark.createDataFrame(rows, "video_id long, message_id string, sent_at timestamp")).collect()
    expected = []
    for video in (7, 8, 9):
        first = {}
        for v, message, at in rows:
            if v == video:
                first[message] = min(at, first.get(message, at))
        run = []
        for at in [*sorted(first.values()), dt.datetime.max]:
            if run and at - run[-1] > dt.timedelta(minutes=10):
                if len(run) > 1:
                    expected.append((video, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    assert sorted(map(tuple, found)) == sorted(expected)


def test_category_at_request_looks_back_over_any_number_of_hours(spark):
    audits = [("t", T0, "prediction", "news", 5, "autotag"), ("t", T0, "prediction", "art", 5, "autotag"),
              ("t", T0, "prediction", None, 9, "scaleai"), ("t", T0, "prediction", "old", None, "scaleai"),
              ("u", T0 + dt.timedelta(days=2), "prediction", "film", 1, "autotag")]
    times = [-1, 0, 30, 60 * 47, 60 * 48, 60 * 90]
    asked = [(str(minute), T0 + dt.timedelta(minutes=minute), 1) for minute in times] + [("none", T0, 2)]
    found = categories_at(
        spark.createDataFrame(asked, "message_id string, received_at timestamp, video_id long"),
        spark.createDataFrame([(1, "t"), (1, "u")], "video_id long, trace_id string"),
        spark.createDataFrame(audits, "trace_id string, timestamp timestamp, stage string, category string, "
                                      "confidence int, strategy string"))
    assert {r.message_id: (r.autotag_category, r.scaleai_category) for r in found.collect()} == {
        "-1": (None, None), "0": ("art", None), "30": ("art", None), str(60 * 47): ("art", None),
        str(60 * 48): ("film", None), str(60 * 90): ("film", None), "none": (None, None)}


def test_predictors_count_as_far_as_editors_proved_them_right(spark):
    # The first predictor is right on nine known videos of ten, the second says one thing always.
    videos = [(i, ["art", "film"][i % 2 if i % 10 else 1 - i % 2], "art") for i in range(100)]
    videos += [(200, "film", "art"), (201, None, "art"), (202, None, None), (203, "unheard", None)]
    known = [(i, ["art", "film"][i % 2]) for i in range(100)] + [(999, "news")]
    found = settled_categories(
        spark.createDataFrame(videos, "video_id long, autotag_category string, scaleai_category string"),
        spark.createDataFrame(known, "video_id long, category string")).collect()
    assert {r.video_id: r.category for r in found} == {200: "film", 201: "art", 203: "art"}
    assert all((r.probability > 0.8) == (r.video_id == 200) for r in found)


def test_division_is_the_best_of_all():
    def fit(n, k):
        return sum(part * math.log(part / n) for part in (k, n - k) if part)

    rng = random.Random(2)
    for trial in range(150):
        size, cost = rng.randint(1, 9), rng.choice([0.5, 3.0, 12.0])
        tried = [rng.randint(1, 40) for _ in range(size)]
        failed = [rng.choice([0, n, rng.randint(0, n), n // 4]) for n in tried]
        best = None
        for count in range(size):
            for inner in combinations(range(1, size), count):
                starts = [0, *inner]
                parts = list(zip(starts, [*inner, size]))
                value = sum(fit(sum(tried[a:b]), sum(failed[a:b])) - cost for a, b in parts)
                if best is None or value > best[0] + 1e-9:
                    best = value, starts
        assert best_division(np.array(tried), np.array(failed), cost) == best[1], (tried, failed, cost)


def test_outages_are_found_and_steady_workers_left_alone(spark):
    rng = random.Random(3)
    rows = [(i, T0 + dt.timedelta(minutes=i), worker, None, None, None, None, 0,
             rng.random() < (0.8 if worker == "flaky" and 3960 <= i < 6000 else 0.1) or None, None)
            for i in range(10_000) for worker in ("steady", "flaky")]
    rows = [(*row[:8], row[8] is not None, None) for row in rows]
    found = steady_periods(spark.createDataFrame(rows, EXTRACTION_ATTEMPTS)).collect()
    assert [r.attempts for r in found if r.worker == "steady"] == [10_000]
    flaky = sorted((r for r in found if r.worker == "flaky"), key=lambda r: r.period)
    assert [r.period for r in flaky] == [1, 2, 3] and sum(r.attempts for r in flaky) == 10_000
    assert abs((flaky[1].started_at - T0).total_seconds() / 60 - 3960) <= 120
    assert abs((flaky[1].ended_at - T0).total_seconds() / 60 - 6000) <= 120
