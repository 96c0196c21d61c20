"""Job entry points. Each takes ``(spark, source)``, passes the raw tables to the library and returns a DataFrame.

``source`` is a directory, a catalog database or a ``Source``. Jobs that write tables take a
``database``; without one they use a sandbox under ``spark.checkpoint.dir``. If a job's result can be
expressed in SQL, ``sql/<job>.sql`` is its spec, and the tests compare the job's output against it.
"""
