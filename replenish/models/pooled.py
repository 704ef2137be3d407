"""Global MLlib random forest trained across all SKUs, so short histories benefit from long ones."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import CALENDAR_FEATURES, DEFAULT_FEATURES, FeatureSpec
from replenish.schemas import SKU_DAY_KEY
from replenish.sources.folders import materialize

POOLED_FOREST = "PooledForest"

_ROWS_PER_TASK = 250_000
_MIN_TASKS, _MAX_TASKS = 8, 100_000
# Labels quantized to a power-of-two step sum exactly, so task order cannot change a tree split.
_LABEL_QUANTIZATION_SCALE = 1024


def pooled_forest_forecast(
    split_df: DataFrame,
    n_trees: int = 20,
    max_depth: int = 8,
    seed: int = 42,
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Fit a single forest on the training rows of all SKUs and predict the test rows.

    Units are divided by the SKU's mean volume to put slow and fast sellers on the same scale.
    The mean comes from the training rows, falling back to the history before the test period.
    Labels are mean-centered and quantized to 1/1024 of that volume, so a tree with an empty
    bootstrap sample predicts the mean.
    """
    mean_volume = F.coalesce(
        F.avg(F.when(~F.col("is_test"), F.abs("units_sold"))).over(
            Window.partitionBy("sku_id")
        ),
        F.abs(f"roll_mean_{max(spec.windows)}"),
    )
    columns_to_scale = [name for name in spec.columns if name not in CALENDAR_FEATURES]
    scaled_df = split_df.withColumn(
        "scale", F.greatest(mean_volume, F.lit(1.0))
    ).withColumns(
        {
            name: (F.col(name) / F.col("scale")).cast("float")
            for name in columns_to_scale
        }
    )
    features_df = materialize(scaled_df.drop("category"), "pooled-features")
    assembler = VectorAssembler(inputCols=spec.columns, outputCol="features")

    train_df = features_df.filter("NOT is_test")
    test_df = features_df.filter("is_test")
    label = _quantize_label(F.col("units_sold") / F.col("scale"))
    n_train, label_mean = train_df.agg(
        F.count("*"), F.zeroifnull(_quantize_label(F.avg(label)))
    ).first()
    if n_train:
        forest = RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=5,
            seed=seed,
        ).fit(
            assembler.transform(
                _repartition_deterministically(train_df, n_train).withColumn(
                    "label", label - label_mean
                )
            )
        )
        predictions_df = forest.transform(assembler.transform(test_df))
    else:
        predictions_df = test_df.limit(0).withColumn("prediction", F.lit(0.0))
    return predictions_df.select(
        *SKU_DAY_KEY,
        F.lit(POOLED_FOREST).alias("model"),
        F.col("units_sold").cast("double").alias("actual"),
        ((label_mean + F.col("prediction")) * F.col("scale")).alias("prediction"),
    )


def _repartition_deterministically(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on the data.

    MLlib samples by partition and row position, so this is required for reproducible results.
    """
    n_partitions = min(max(math.ceil(n_rows / _ROWS_PER_TASK), _MIN_TASKS), _MAX_TASKS)
    return train_df.repartition(n_partitions, *SKU_DAY_KEY).sortWithinPartitions(
        "date", "sku_id"
    )


def _quantize_label(value: Column) -> Column:
    return F.rint(value * _LABEL_QUANTIZATION_SCALE) / _LABEL_QUANTIZATION_SCALE
