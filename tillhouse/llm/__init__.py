"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns one. Text work runs in Arrow batches
inside Spark tasks; grouping, joining and sorting across documents is left to
Spark. Intermediate tables go to the shared folder of the session
(``spark.checkpoint.dir``), so a lost executor costs only its own tasks.
"""
