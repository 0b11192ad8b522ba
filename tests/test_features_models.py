"""PCA against NumPy, and the Spark ML classifiers' accuracy floors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from viewlens.plans import images


def test_projection_matches_numpy_eigenvectors(spark):
    folder = data_dir("sf0.001")
    proj = images.pca_project(spark, folder, d=5)
    train = images.valid_split(spark, folder, "train").orderBy("image_id").collect()
    x = np.array([r.features for r in train], dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:5]]
    want = x @ top
    got = {r.image_id: r.pca for r in proj.where(F.col("split") == "train").collect()}
    mat = np.array([got[r.image_id] for r in train])
    signs = np.sign((mat * want).sum(axis=0))
    scale = np.linalg.norm(x, axis=1)[:, None]
    assert np.allclose(mat * signs / scale, want / scale, atol=1e-6)


def test_knn_pca_accuracy(spark):
    scored = images.knn_classify(spark, data_dir("sf0.01"))
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= 0.9
