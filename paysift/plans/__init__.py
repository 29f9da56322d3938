"""Named reports over a directory of tables. Each is a function of ``(spark, data_dir)``.

Reports that can be expressed in SQL have a matching ``*_SQL`` constant: a DuckDB reference query
written for clarity rather than scale. The tests compare the two results. Reports that persist output
write to a new scratch directory; call the underlying job to choose the location.
"""
