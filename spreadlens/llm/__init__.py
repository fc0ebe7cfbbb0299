"""Text operators for building large training corpora.

Each operator takes and returns DataFrames and runs on Spark: archives, mixing, tokenizing,
line and near-duplicate removal, sharding, quality rules, nearest neighbours, token counts and
language identification. ``queries`` holds one runnable job per operator over stored tables.
"""
