"""Picking documents by id without shuffling the texts of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that are broadcast at most; as numbers they take some 20 bytes each.
MOST_IDS = 2_000_000


def picked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids`` (stored, one ``doc_id`` column).

    Up to ``MOST_IDS`` ids go to the documents.  More are joined by a shuffle.
    """
    few = ids.limit(MOST_IDS + 1).count() <= MOST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
