"""Fitted models, kept in versions: a new fit replaces the one in use once it is completely written."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from swapgrid.session import shared_dir
from swapgrid.sources import stores


class ModelNotFoundError(FileNotFoundError):
    """No completely written model is kept under this root."""


def model_root(spark: SparkSession, name: str) -> str:
    """Where the model of this name is kept by default: under the cluster's shared folder."""
    return f"{shared_dir(spark)}/models/{name}"


def keep_model(spark: SparkSession, model: PipelineModel, root: str) -> None:
    folder = f"{root}/versions/{uuid.uuid4().hex}"
    model.save(folder)
    stores.switch_readers(spark, root, folder)


def load_model(spark: SparkSession, root: str) -> PipelineModel:
    """The model kept last."""
    folder = stores.current_folder(spark, root)
    if folder is None:
        raise ModelNotFoundError(f"no fitted model is kept under {root}")
    return PipelineModel.load(folder)
