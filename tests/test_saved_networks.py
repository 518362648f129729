"""Training log and scores of saved networks."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from gradewise.plans import models
from gradewise.plans.analysis import split_rows
from table_sets import table_dir


def test_log_follows_the_training_rules(spark):
    base = table_dir("sf0.01")
    train = {r.faculty: r["count"] for r in split_rows(spark, base).where("part = 'train'").groupBy("faculty").count().collect()}
    runs = defaultdict(list)
    for r in models.run_network_training_log(spark, base).collect():
        runs[r.faculty].append(r)
    assert {f for f, n in train.items() if n >= 10} <= set(runs)
    for faculty, log in runs.items():
        log.sort(key=lambda r: r.epoch)
        assert [r.epoch for r in log] == list(range(1, len(log) + 1))
        assert {(r.train_rows, r.validation_rows) for r in log} == {(log[0].train_rows, train[faculty] - log[0].train_rows)}
        assert all(r.updates >= math.ceil(r.train_rows / 128) for r in log)
        rate, best, failed = 0.001, math.inf, 0
        for r in log:
            assert failed < 4 and math.isclose(r.learning_rate, rate)
            failed = 0 if r.validation_loss < best else failed + 1
            best = min(best, r.validation_loss)
            if failed == 2:
                rate = max(rate / 10, 0.00001)
        assert failed == 4 or len(log) == 50
        assert [r.epoch for r in log if r.kept] == [min(log, key=lambda r: (r.validation_loss, r.epoch)).epoch]
