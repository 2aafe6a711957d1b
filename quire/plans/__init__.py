"""End-to-end batch jobs.

Each job has two layers: a function over DataFrames (and, where it writes, a
:class:`quire.operators.keyed.Keyspace`) that holds the logic, and a function
of ``(spark, folder)`` that reads the job's input tables from ``folder`` and
returns the result DataFrame.
"""
