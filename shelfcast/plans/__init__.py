"""Built-in queries and jobs, each a function that takes a Spark session and a data directory.

Jobs that write results also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``.sql`` file named after the
function sits next to its module, and the tests compare the two.
"""
