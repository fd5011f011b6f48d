"""Operators that turn a corpus of documents into language-model training data, on Spark.

Every operator takes and returns DataFrames and works on whole texts. Python code runs inside Spark
tasks on Arrow batches; what a job keeps for a later step is written to the shared folder that the
session names for checkpoints. Nothing else in the library imports this package.
"""
