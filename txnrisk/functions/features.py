"""Model features and the logistic score, as plain column expressions.

Everything here compiles into whole-stage code: a model's coefficients become
literals, so scoring a table is one projection with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The numeric features, in model order; one indicator per type label follows.
NUMERIC_FEATURES = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "errorBalanceOrig", "errorBalanceDest",
]

#: Inputs that must be present (not null, not NaN) before a row can be scored.
SCORING_INPUTS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

TYPE_PREFIX = "type="


def error_balance_orig() -> Column:
    """Sender balance error: (newbalanceOrig + amount) - oldbalanceOrg.

    Zero for a consistent debit of the sender, 2 x amount for a consistent
    credit; evaluated left to right with no rounding.
    """
    return (F.col("newbalanceOrig") + F.col("amount")) - F.col("oldbalanceOrg")


def error_balance_dest() -> Column:
    """Payee balance error: (oldbalanceDest + amount) - newbalanceDest."""
    return (F.col("oldbalanceDest") + F.col("amount")) - F.col("newbalanceDest")


def with_balance_errors(df: DataFrame) -> DataFrame:
    return df.withColumns({"errorBalanceOrig": error_balance_orig(),
                           "errorBalanceDest": error_balance_dest()})


def type_indicator(label: str) -> Column:
    """1.0 when ``type`` equals the label exactly, else 0.0 (null type too)."""
    return F.when(F.col("type") == F.lit(label), F.lit(1.0)).otherwise(F.lit(0.0))


def feature_expr(name: str) -> Column:
    """The column behind a feature name ('amount', 'errorBalanceOrig', 'type=X')."""
    if name.startswith(TYPE_PREFIX):
        return type_indicator(name[len(TYPE_PREFIX):])
    if name == "errorBalanceOrig":
        return error_balance_orig()
    if name == "errorBalanceDest":
        return error_balance_dest()
    return F.col(name).cast("double")


def feature_names(type_labels: list[str]) -> list[str]:
    return NUMERIC_FEATURES + [TYPE_PREFIX + t for t in type_labels]


def feature_array(type_labels: list[str]) -> Column:
    """The model input as ``array<double>`` of length 8 + number of labels."""
    return F.array(*[feature_expr(n) for n in feature_names(type_labels)])


def scorable(df: DataFrame) -> DataFrame:
    """Rows whose numeric inputs are all present and not NaN."""
    cond = F.lit(True)
    for c in SCORING_INPUTS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


@dataclass(frozen=True)
class RiskModel:
    """Parameters of one saved logistic-regression model."""

    model_version: int
    type_labels: list[str]
    feature_names: list[str]
    coefficients: list[float]
    intercept: float
    threshold: float = 0.5
    max_iter: int = 20
    reg_param: float = 0.1
    elastic_net_param: float = 0.8
    trained_at: object = field(default=None, compare=False)

    @classmethod
    def from_row(cls, row) -> "RiskModel":
        d = row.asDict()
        return cls(model_version=int(d["model_version"]), type_labels=list(d["type_labels"]),
                   feature_names=list(d["feature_names"]), coefficients=[float(c) for c in d["coefficients"]],
                   intercept=float(d["intercept"]), threshold=float(d["threshold"]),
                   max_iter=int(d["max_iter"]) if d.get("max_iter") is not None else 20,
                   reg_param=float(d["reg_param"]) if d.get("reg_param") is not None else 0.1,
                   elastic_net_param=float(d["elastic_net_param"]) if d.get("elastic_net_param") is not None else 0.8,
                   trained_at=d.get("trained_at"))

    def margin(self) -> Column:
        """intercept + sum of coefficient x feature, summed in feature order."""
        if len(self.feature_names) != len(self.coefficients):
            raise ValueError(f"model {self.model_version}: {len(self.feature_names)} features "
                             f"but {len(self.coefficients)} coefficients")
        z = F.lit(float(self.intercept))
        for name, coef in zip(self.feature_names, self.coefficients):
            z = z + F.lit(float(coef)) * feature_expr(name)
        return z

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def prediction(self, probability: Column) -> Column:
        """1.0 only when the probability is strictly above the threshold."""
        return F.when(probability > F.lit(float(self.threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def score(df: DataFrame, model: RiskModel, probability_col: str = "fraud_probability",
          prediction_col: str = "prediction") -> DataFrame:
    """Add the model's fraud probability and 0/1 prediction to every row."""
    scored = df.withColumn(probability_col, model.probability())
    return scored.withColumn(prediction_col, model.prediction(F.col(probability_col)))
