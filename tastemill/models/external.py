"""Batch inference on feature vectors with a non-Spark model, such as a saved Keras or ONNX network."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tastemill.functions.vectors import is_valid_vector

Predictor = Callable[[np.ndarray], np.ndarray]


def predict_with_external_model(
    df: DataFrame,
    features_col: str,
    width: int,
    load_model: Callable[[], Predictor],
    batch_size: int = 512,
) -> DataFrame:
    """Add a ``prediction`` column, which is null unless the feature vector has exactly ``width`` finite values.

    ``load_model`` runs once per Python worker; the predictor it returns receives matrices of up to ``batch_size`` rows.
    """
    predict_udf = predict_batch_udf(
        load_model,
        return_type=DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=[[width]],
    )
    is_valid = is_valid_vector(F.col(features_col), width)
    # Spark evaluates a Python UDF on every row, even inside a conditional, so replace invalid vectors with zeros.
    inputs = F.when(is_valid, F.col(features_col)).otherwise(
        F.array_repeat(F.lit(0.0), width)
    )
    return df.withColumn("prediction", F.when(is_valid, predict_udf(inputs)))
