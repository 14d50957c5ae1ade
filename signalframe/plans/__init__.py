"""Job entry points. Each takes a Spark session and the input table directory, and returns its result as a DataFrame.

Jobs that persist tables also take an ``output_dir``. If it is omitted, they use a temporary directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""
