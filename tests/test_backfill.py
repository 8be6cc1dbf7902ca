"""Missing category predictions are added once."""

from __future__ import annotations

import pytest

from mediatag.plans.catalogue import BACKFILL_MISSING_PREDICTIONS_SQL, backfill_missing_predictions
from mediatag.session import new_work_dir
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_second_run_adds_nothing(spark, request, which):
    tables, store = request.getfixturevalue(which), new_work_dir(spark, "backfill-test")
    added = backfill_missing_predictions(spark, tables, store)
    assert_same(added, BACKFILL_MISSING_PREDICTIONS_SQL, tables, ignore=("timestamp",))
    assert added.where("timestamp is null").isEmpty()
    assert spark.read.parquet(store).count() == added.count()
    assert backfill_missing_predictions(spark, tables, store).isEmpty()
