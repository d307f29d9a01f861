"""Feature importance for predicting a target column."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from tastemill.operators.cleaning import handle_missing
from tastemill.operators.splitting import DEFAULT_SEED
from tastemill.sources.storage import materialize_with_metrics, create_local_df


def feature_importances(
    df: DataFrame, features: Sequence[str], label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``feature_name, importance, rank`` from a random forest, whose splits are invariant to feature scale.

    Missing values are imputed with the median. Importances sum to 1 and are uniform if no informative split is found.
    """
    df, metrics = materialize_with_metrics(df.select(*features, label_col))
    gains = [0.0] * len(features)
    if metrics["rows"]:
        imputed_df = handle_missing(df, "median", features).fillna(0.0, list(features))
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="_features"
        ).transform(imputed_df)
        forest = RandomForestRegressor(
            featuresCol="_features",
            labelCol=label_col,
            numTrees=10,
            maxDepth=5,
            featureSubsetStrategy="all",
            seed=seed,
        )
        gains = forest.fit(assembled_df).featureImportances.toArray().tolist()
    importances = [
        gain / sum(gains) if sum(gains) else 1 / len(gains) for gain in gains
    ]
    ranked = sorted(zip(features, importances), key=lambda entry: (-entry[1], entry[0]))
    rows = [
        (name, importance, rank) for rank, (name, importance) in enumerate(ranked, 1)
    ]
    return create_local_df(
        df.sparkSession, rows, "feature_name string, importance double, rank int"
    )
