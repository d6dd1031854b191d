"""The analyses, as functions of DataFrames, with SQL statements of their results beside them."""
