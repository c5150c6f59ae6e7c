"""Effects fitted on counted rows equal those fitted on the rows themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from effectlab.operators.effects import Stage, counted_rows, effect_rows, fit_effects


def test_counted_rows_give_the_same_effects(spark):
    # Made-up rows: every game stands there once per player.
    rows = spark.createDataFrame([(g % 7 - 3, g % 2, g % 3) for g in range(30) for _ in range(1 + g % 5)], "y long, a long, b long")
    counted = counted_rows(rows, ("y", "a", "b"))
    assert counted.count() < rows.count()
    stages = ["a", Stage("b", where=F.col("a") == 1)]
    plain, fewer = (effect_rows(fit).orderBy("stage", "key_value").collect() for fit in (
        fit_effects(rows, "y", stages, (2.0,)), fit_effects(counted, "y", stages, (2.0,), weight="_n")))
    assert [(r.stage, r.key_value, r.n) for r in plain] == [(r.stage, r.key_value, r.n) for r in fewer]
    assert [r.effect for r in fewer] == pytest.approx([r.effect for r in plain], abs=1e-12)
