"""Stable per-dataset locations for saved models, master tables and histories.

Jobs over the same data folder share one store under the session's checkpoint root, so a
scoring job finds the model a training job saved ("load the current model, or train one
if none exists"). Passing ``root`` overrides the location.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from salescast import workspace
from salescast.operators.models import ModelStore


def store_root(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    if root:
        return root
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    digest = hashlib.sha1(full.encode()).hexdigest()[:12]
    return os.path.join(workspace.checkpoint_root(spark), "salescast", "stores", digest)


def model_store(spark: SparkSession, data_dir: str, root: str | None = None) -> ModelStore:
    return ModelStore(spark, os.path.join(store_root(spark, data_dir, root), "models"))
