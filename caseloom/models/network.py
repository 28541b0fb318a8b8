"""Train one dense neural network per fold using MLlib's multilayer perceptron."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from caseloom.functions.naming import TARGET
from caseloom.functions.numbers import finite_or_null
from caseloom.functions.sql import quote
from caseloom.models.baselines import KEYS, held_out
from caseloom.models.vectors import (
    max_concurrent_fits,
    max_tasks_for_rows,
    materialize_vectors,
    to_feature_vector,
)
from caseloom.operators.folds import N_FOLDS
from caseloom.sources import files
from caseloom.workspace import checkpoint

HIDDEN_LAYERS = (256, 256)

# MLlib weights all blocks equally, including each task's partial last block. This many blocks makes the bias negligible.
MIN_BLOCKS_PER_TASK = 150


def network_probabilities(
    df: DataFrame, inputs: Sequence[str], max_iter: int, model_dir: str, seed: int = 42
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Return out-of-fold ``probability`` and each fold's training loss, initially and after each L-BFGS iteration.

    Each iteration uses the full-batch gradient, so partitioning has little effect on the result. Missing values are
    filled with 0, then inputs are asinh-transformed and standardized using training set statistics. Each network is
    saved. If ``model_dir`` already contains one with the same inputs, training warm-starts from its weights.
    """
    spark = df.sparkSession
    feature_exprs = (
        f"asinh(zeroifnull({finite_or_null(f'double({quote(name)})')}))"
        for name in inputs
    )
    vectors_df = checkpoint(df.select(*KEYS, to_feature_vector(feature_exprs)))
    losses = {}

    def fit_and_predict(
        fold: int, train_df: DataFrame, validation_df: DataFrame
    ) -> DataFrame:
        path = f"{model_dir}/network-fold{fold}"
        network = MultilayerPerceptronClassifier(
            featuresCol="scaled",
            labelCol=TARGET,
            probabilityCol="by_class",
            layers=[len(inputs), *HIDDEN_LAYERS, 2],
            maxIter=max_iter,
            seed=seed,
        )
        if files.exists(spark, f"{path}/_inputs.json"):
            if files.read_json(spark, f"{path}/_inputs.json") != list(inputs):
                raise ValueError(f"The network in {path} was trained on other inputs.")
            network.setInitialWeights(PipelineModel.load(path).stages[-1].weights)
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        n_cases = train_df.count()
        block_size = n_cases // (max_tasks_for_rows(n_cases) * MIN_BLOCKS_PER_TASK)
        network.setBlockSize(min(max(block_size, 1), network.getBlockSize()))
        pipeline_model = Pipeline(stages=[scaler, network]).fit(
            materialize_vectors(train_df, n_cases)
        )
        losses[fold] = pipeline_model.stages[-1].summary().objectiveHistory
        pipeline_model.write().overwrite().save(path)
        files.write_json(spark, f"{path}/_inputs.json", list(inputs))
        scored_df = PipelineModel.load(path).transform(validation_df)
        return scored_df.select(
            *KEYS, vector_to_array("by_class")[1].alias("probability")
        )

    return (
        held_out(vectors_df, fit_and_predict, max_concurrent_fits(df, N_FOLDS)),
        losses,
    )
