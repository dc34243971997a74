"""The fraud model as one Spark ML pipeline, from raw transactions to a decision.

``fit_pipeline`` trains every step in order: balance errors, type index, type
indicators, feature vector and logistic regression.  ``scoring_pipeline`` turns the
parameters of any saved version into a pipeline of SQL stages.  It needs nothing but
Spark to be loaded and applied, in batch or to a stream, and gives the same scores,
bit for bit, as ``functions.features.score``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from txnrisk.functions.features import NUMERIC_FEATURES, TYPE_PREFIX, RiskModel, feature_names, score
from txnrisk.operators import model as model_ops

BALANCE_ERRORS = """SELECT *, newbalanceOrig + amount - oldbalanceOrg AS errorBalanceOrig,
       oldbalanceDest + amount - newbalanceDest AS errorBalanceDest FROM __THIS__"""


def fit_pipeline(train: DataFrame, label: str = "isFraud", max_iter: int = model_ops.MAX_ITER,
                 reg_param: float = model_ops.REG_PARAM, elastic_net_param: float = model_ops.ELASTIC_NET_PARAM) -> PipelineModel:
    """Fit all steps of the model on labelled transactions.

    Types are numbered by descending count, ties by name; a type that training
    lacks, or none, has no indicator.
    """
    return Pipeline(stages=[
        SQLTransformer(statement=BALANCE_ERRORS),
        SQLTransformer(statement=f"SELECT *, CAST({label} AS DOUBLE) AS label FROM __THIS__"),
        StringIndexer(inputCol="type", outputCol="type_index", handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCol="type_index", outputCol="type_vec"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "type_vec"], outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net_param, family="binomial"),
    ]).fit(train)


def pipeline_parameters(fitted: PipelineModel, version: int = 1) -> RiskModel:
    """The parameters of a pipeline that ``fit_pipeline`` trained, as a row of the model table has them."""
    types, regression = list(fitted.stages[2].labels), fitted.stages[-1]
    return RiskModel(
        model_version=version, type_labels=types, feature_names=feature_names(types),
        coefficients=regression.coefficients.toArray().tolist(), intercept=float(regression.intercept),
        threshold=regression.getThreshold(), max_iter=regression.getMaxIter(), reg_param=regression.getRegParam(),
        elastic_net_param=regression.getElasticNetParam())


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scoring_pipeline(model: RiskModel) -> PipelineModel:
    """A model's parameters as a pipeline that adds ``fraud_probability`` and ``prediction`` to raw transactions."""
    def feature(name: str) -> str:
        if name.startswith(TYPE_PREFIX):
            return f"CASE WHEN type = {_text(name[len(TYPE_PREFIX):])} THEN 1.0D ELSE 0.0D END"
        return f"CAST({name} AS DOUBLE)"

    terms = [f"{float(model.intercept)!r}D", *[f"({float(c)!r}D) * {feature(n)}" for n, c in zip(model.feature_names, model.coefficients)]]
    probability = f"SELECT *, 1.0D / (1.0D + exp(-({' + '.join(terms)}))) AS fraud_probability FROM __THIS__"
    decision = f"SELECT *, CASE WHEN fraud_probability > {float(model.threshold)!r}D THEN 1.0D ELSE 0.0D END AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=s) for s in (BALANCE_ERRORS, probability, decision)])


def save_pipeline(model: RiskModel, folder: str) -> None:
    """Save a model whole under ``<folder>/pipeline``, replacing an earlier one."""
    scoring_pipeline(model).write().overwrite().save(f"{folder.rstrip('/')}/pipeline")


def load_pipeline(folder: str) -> PipelineModel:
    """The model that was saved whole under ``folder``."""
    return PipelineModel.load(f"{folder.rstrip('/')}/pipeline")


def apply_model(rows: DataFrame, model: RiskModel | PipelineModel) -> DataFrame:
    """``rows`` with the fraud probability and prediction of a model in either form."""
    return model.transform(rows) if isinstance(model, PipelineModel) else score(rows, model)
