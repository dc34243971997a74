"""Column names and schemas of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: Balance and amount columns, all doubles in currency units.
MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

#: The labelled transaction table as exported, in table order.
RAW_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

#: Columns of a transaction without its row key.
TRANSACTION_COLUMNS = RAW_COLUMNS[1:]

#: Key under which repeated exports of one transaction are recognised.
DEDUP_KEYS = ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig"]

#: Fields of one transaction message, in message order.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
])
MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()

#: The scored-transaction table that the scorer appends to and reports read.
SCORED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("fraud_probability", T.DoubleType()),
])
SCORED_COLUMNS = SCORED_SCHEMA.fieldNames()

#: Saved model parameters, one row per version.
MODEL_SCHEMA = T.StructType([
    T.StructField("model_version", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("type_labels", T.ArrayType(T.StringType())),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
])
