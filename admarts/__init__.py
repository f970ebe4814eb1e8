"""admarts: advertising traffic and revenue marts built from Spark DataFrame
operators.

``admarts.operators`` holds the DataFrame -> DataFrame building blocks,
``admarts.plans`` the jobs that read a folder of source tables and return a
result, ``admarts.sources`` the validated readers and mart writers, and
``admarts.streaming`` the incremental versions fed by file streams.
"""

__version__ = "0.1.0"
