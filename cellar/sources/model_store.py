"""Saving and loading fitted pipelines on shared storage."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


def model_save(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline, replacing any model already in ``path``."""
    model.write().overwrite().save(path)


def model_load(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a pipeline saved by :func:`model_save`, into ``spark`` if given."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)
