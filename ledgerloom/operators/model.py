"""A classifier of audit outcomes, trained with Spark MLlib on the training split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_predict(split: DataFrame, feature_cols: list[str], target_col: str = "target",
                max_depth: int = 12, seed: int = 42) -> DataFrame:
    """Train a decision tree on rows with split 'train'; return the 'test' rows with
    ``predicted_target``. Missing feature values are read as 0."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    filled = split.fillna(0, subset=feature_cols)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="__features")
    data = assembler.transform(filled).withColumn("__label", F.col(target_col).cast("double"))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = DecisionTreeClassifier(featuresCol="__features", labelCol="__label",
                                   predictionCol="__pred", maxDepth=max_depth, maxBins=64,
                                   seed=seed).fit(train)
    return (model.transform(test)
            .withColumn("predicted_target", F.col("__pred").cast("int"))
            .drop("__features", "__label", "__pred", "rawPrediction", "probability"))
