"""Operators that turn raw web text into training data for language models.

Each module holds one operator: a function from DataFrame to DataFrame, and a
function of (spark, data_dir) that applies it to a whole table of the folder.
"""
