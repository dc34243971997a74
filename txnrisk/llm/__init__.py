"""Preparing a text corpus for language-model training, as Spark jobs.

Every module holds one operator with its own general interface, and beside it
the job that applies the operator to the tables of a data folder.
"""
