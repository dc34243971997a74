"""Column expressions: model features and scores, money, hashing."""
