"""Runnable reports and jobs over a folder of the shop's tables.

Each public function here takes ``(spark, data_dir)``: ``data_dir`` holds one
Parquet copy per input (``shop_events``, ``order_lines``, ``city_levels``,
``payments``), every measure stored as text.  The function loads what it
needs, types it and returns the report as a DataFrame; jobs also publish
their report tables.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named like the tables; the tests compare the two.
"""
