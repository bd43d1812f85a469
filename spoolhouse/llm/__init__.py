"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames. Tasks hold a bounded number of
documents at a time; intermediate tables go to the session's shared checkpoint folder, so
a lost executor only re-runs its own tasks.
"""
