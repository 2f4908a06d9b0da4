"""Report plans: each function takes DataFrames and returns the report DataFrame.

Every plan module also holds DuckDB reference SQL for its reports, over views named like
the input tables; the tests run both and compare the rows.
"""
