"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Each query that can be expressed in SQL is paired with a DuckDB reference query. The SQL specifies
the expected result, and the tests compare the two.
"""
