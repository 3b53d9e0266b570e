"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Unless documented otherwise, `docs` has the columns doc_id
(an integer) and text. Null values, duplicate rows and extra columns of any name are allowed: reports
drop the extra columns, and filters pass them through unchanged. Empty input produces empty output.

The jobs in `queries` apply the operators to a directory of Parquet tables.
"""
