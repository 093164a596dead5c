"""Saving and loading latent-factor models."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, size, when

from reelrank.functions.vectors import is_vector
from reelrank.sources.schemas import MOVIE_FACTORS, USER_FACTORS, Dataset
from reelrank.sources.table import BatchId
from reelrank.sources.warehouse import Warehouse

# User and movie factors share one table so that readers never mix factors from different model versions.
FACTOR_MODEL = "factor_model"


class FactorModel(NamedTuple):
    """User factors ``(uid, features)`` and movie factors ``(mid, features)``, whose dot product predicts the score."""

    users: DataFrame
    movies: DataFrame


def save_model(model: FactorModel, output: Warehouse) -> DataFrame:
    """Overwrite the published model and return it as ``(kind, owner_id, n_ratings, features)``."""
    users = model.users.selectExpr(
        "'user' AS kind", "uid AS owner_id", "n_ratings", "features"
    )
    movies = model.movies.selectExpr(
        "'movie' AS kind", "mid AS owner_id", "n_ratings", "features"
    )
    float32_features = col("features").cast("array<float>")
    overflow_error = raise_error(
        "some scores are too large: a fitted vector does not fit float32"
    )
    validated = when(
        is_vector(float32_features, size(float32_features)), float32_features
    ).otherwise(overflow_error)
    return output.publish(
        FACTOR_MODEL,
        users.union(movies).withColumn("features", validated),
        partition_by=("kind",),
    )


def load_model(source: Warehouse, rank: int) -> FactorModel:
    """Load the stored model, keeping only vectors that consist of exactly ``rank`` finite values."""
    return FactorModel(
        load_stored_users(source).filter(is_vector("features", rank)),
        load_movie_vectors(source, rank),
    )


def load_movie_vectors(source: Warehouse, rank: int) -> DataFrame:
    return _stored(source, "movie", MOVIE_FACTORS).filter(is_vector("features", rank))


def get_movie_vectors_version(source: Warehouse) -> BatchId:
    """Return the model version of the currently stored movie vectors."""
    return source.edition(
        FACTOR_MODEL if source.table(FACTOR_MODEL).exists() else MOVIE_FACTORS.name
    )


def load_stored_users(source: Warehouse) -> DataFrame:
    """Load all stored user factors, including invalid vectors."""
    return _stored(source, "user", USER_FACTORS)


def _stored(source: Warehouse, kind: str, dataset: Dataset) -> DataFrame:
    """Read user or movie factors from the published model, falling back to ``dataset`` if none is published."""
    table = source.table(FACTOR_MODEL)
    if not table.exists():
        return source.read(dataset)
    return (
        table.read()
        .filter(col("kind") == kind)
        .select("owner_id", "features")
        .toDF(*dataset.columns)
    )
