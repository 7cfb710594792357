"""DataFrame-to-DataFrame operators: models, data quality checks and downstream analyses.

Most are lazy. Those that run Spark jobs eagerly or read their input more than once document it.
"""
