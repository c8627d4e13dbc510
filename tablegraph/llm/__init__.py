"""Operators that prepare training data for language models.

Each operator takes a DataFrame and documents how it handles nulls, duplicates and empty input.
Output columns overwrite input columns of the same name, and other columns pass through unchanged.
Nothing else in the library depends on this package.
"""
