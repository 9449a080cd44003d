"""Operators that turn a document table into training data for language models.

Every operator works on a DataFrame with a document id and a text column, uses
only the columns it names (other columns never get in the way), and keeps hot
groups out of single tasks: rows are combined before each shuffle, and what is
broadcast has a fixed size limit.
"""
