"""Tests for alternating least squares: exact results for fixed initialization, invariants for random initialization."""

import math

import numpy as np
import pytest
from reelrank.operators.ratings import split_duplicate_counts
from reelrank.sources.schemas import RATINGS
from reelrank.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import rows, settings, write_tables


def extract_vectors(model_rows: list[tuple], kind: str) -> brute_force.Vectors:
    return {
        entity_id: np.array(features)
        for row_kind, entity_id, _, features in model_rows
        if row_kind == kind
    }


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def test_duplicate_ratings_do_not_skew_train_test_split(spark, tmp_path):
    ratings = [(1, 1, 5.0, 0)] * 1000 + [(uid, 2, 3.0, 0) for uid in range(2000)]
    source = Warehouse(spark, write_tables(tmp_path, ratings=ratings))
    n_train, n_test = (
        split_duplicate_counts(source.read(RATINGS), seed=1)
        .selectExpr("sum(n_train)", "sum(n_test)")
        .first()
    )
    assert n_train + n_test == 3000 and abs(n_test - 600) < 60
