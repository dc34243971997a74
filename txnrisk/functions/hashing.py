"""Seeded hash keys for repeatable sampling and splitting.

A row's fate depends only on its key and a salt, never on partitioning or row
order, and the same rule can be written in any SQL engine with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Salts of the two hash rules: undersampling keeps the non-fraud rows with the
#: smallest md5 of '42:<key>'; the split puts a row in training when md5 of
#: 'split:42:<key>' sorts below TRAIN_CUTOFF (80% of the hash range).
UNDERSAMPLE_SALT = "42:"
SPLIT_SALT = "split:42:"
TRAIN_CUTOFF = "cccccccd"
#: Cross-validation folds are thirds of the hash range of 'fold:42:<key>'.
FOLD_SALT = "fold:42:"
FOLD_CUTOFFS = ["55555555", "aaaaaaaa"]


def salted_md5(key: Column, salt: str) -> Column:
    """Lowercase hex md5 of the salt followed by the key in decimal text."""
    return F.md5(F.concat(F.lit(salt), key.cast("string")))


def is_training_row(key: Column) -> Column:
    return salted_md5(key, SPLIT_SALT) < F.lit(TRAIN_CUTOFF)


def fold_of(key: Column) -> Column:
    """0, 1 or 2: a row's cross-validation fold."""
    h = salted_md5(key, FOLD_SALT)
    return F.when(h < FOLD_CUTOFFS[0], 0).when(h < FOLD_CUTOFFS[1], 1).otherwise(2)
