"""Segment accounts by trading behaviour using k-means clustering."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit, log

from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import is_sell, trade_value
from tallyhouse.plans.inputs import load_completed_trades, open_warehouse
from tallyhouse.session import checkpoint, run_in_parallel
from tallyhouse.warehouse.core import Run

_FEATURE_COLUMNS = ["log_trades", "log_securities", "rounded_log_size", "sell_share"]

# k-means can converge to a poor local optimum, so keep the best of this many initialisations.
_NUM_INITIALISATIONS = 3


def account_behaviour_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Cluster accounts by trade count, distinct securities traded, trade size and proportion of sells.

    The scaler and cluster centres are saved as one pipeline model, so new accounts can be assigned a segment later.
    """
    accounts = checkpoint(
        load_completed_trades(spark, data_dir)
        .groupBy("account_id")
        .agg(
            *alias_columns(
                trades=count("*"),
                securities=count_distinct("security_id"),
                mean_log_size=avg(log(trade_value())),
                sell_share=avg(is_sell().cast("int")),
            )
        )
    )
    if accounts.isEmpty():
        return accounts.withColumn("segment", lit(0))
    # Round so that scaling does not amplify floating-point error when all accounts have the same trade size.
    features = accounts.withColumns(
        {
            "log_trades": log("trades"),
            "log_securities": log("securities"),
            "rounded_log_size": F.round("mean_log_size", 9),
        }
    )
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="traits")
    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features")
    scaling_model = Pipeline(stages=[assembler, scaler]).fit(features)
    scaled_features = scaling_model.transform(features)
    # Spark's block solver fails when there are fewer distinct points than clusters.
    params = {
        "k": num_segments,
        "maxIter": 100,
        "tol": 1e-2,
        "solver": "row",
        "predictionCol": "segment",
    }
    estimators = [KMeans(**params, seed=seed) for seed in range(_NUM_INITIALISATIONS)]
    best_model = min(
        run_in_parallel(spark, lambda kmeans: kmeans.fit(scaled_features), estimators),
        key=lambda model: model.summary.trainingCost,
    )
    model_dir = (
        f"{open_warehouse(spark, warehouse_dir).path('models.segments')}/{Run().id}"
    )
    PipelineModel([*scaling_model.stages, best_model]).save(model_dir)
    return best_model.transform(scaled_features).select(*accounts.columns, "segment")
