"""The narrow working set of the models: the same rows and labels, with less to store."""

from __future__ import annotations

from collections import Counter

import pytest

from effectlab.plans.working_set import MODEL_COLUMNS, ROW_KEY, build_model_set, build_working_set
from effectlab.session import Workspace


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_models_read_the_rows_of_the_working_set(spark, request, tables):
    folder = request.getfixturevalue(tables)
    own = Workspace.fresh(spark, "model-set-test")
    narrow, whole = build_model_set(spark, folder, own), build_working_set(spark, folder)
    columns = (ROW_KEY, "split", *MODEL_COLUMNS)
    assert not own.has("working_set") and set(own.read("model_set").columns) == {"split", *MODEL_COLUMNS}
    rows, want = (Counter(map(str, ws.rows.select(*columns).collect())) for ws in (narrow, whole))
    assert rows == want and rows


def test_scattered_columns_are_stored_without_a_dictionary(spark):
    own = Workspace.fresh(spark, "scattered-test")
    own.write(spark.range(1000).selectExpr("id % 5 as few", "xxhash64(id) as many").coalesce(1), "rows", scattered=["many"])
    pq = pytest.importorskip("pyarrow.parquet")
    files = own.read("rows").inputFiles()
    group = pq.ParquetFile(files[0].removeprefix("file://")).metadata.row_group(0)
    assert [group.column(i).has_dictionary_page for i in range(2)] == [True, False]
