"""Operators that turn raw web text into training data for language models.

Each operator has its own module, whose docstring describes the algorithm. Unless documented
otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` columns. If it passes input
columns through, its output columns overwrite any input columns with the same name.

Nothing else in the library imports this package.
"""
