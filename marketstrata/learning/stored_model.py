"""Persist trained models in a warehouse, so that new rows can be scored without retraining."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from marketstrata.storage.tables import PartFolder
from marketstrata.storage.warehouse import Warehouse


class VersionedModel(ABC):
    """A model versioned under ``models/<name>``. A version becomes visible only after it is fully saved."""

    name: ClassVar[str]

    @classmethod
    def train(cls, train_df: DataFrame, warehouse: Warehouse) -> Self:
        """Train a model on ``train_df`` and publish it as the latest version."""
        versions = cls._versions(warehouse)
        model_dir = versions.new_part()
        model = cls.fit(train_df, model_dir)
        versions.publish(model_dir)
        return model

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Self:
        """Load the most recently trained version."""
        versions = cls._versions(warehouse).live_parts()
        if not versions:
            raise FileNotFoundError(
                f"No model {cls.name} has been trained in {warehouse.root}"
            )
        return cls.load(warehouse.spark, versions[-1].path)

    @classmethod
    @abstractmethod
    def fit(cls, train_df: DataFrame, model_dir: str) -> Self:
        """Fit a model on ``train_df`` and save it to the new directory ``model_dir``."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model that :meth:`fit` saved to ``model_dir``."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an added prediction column."""

    @classmethod
    def _versions(cls, warehouse: Warehouse) -> PartFolder:
        return PartFolder(warehouse.spark, f"{warehouse.root}/models/{cls.name}")
