"""Splitting labelled documents into training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for each document id; a null id gets 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))
