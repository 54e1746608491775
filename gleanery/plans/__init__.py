"""The jobs, one package per subject.

In each package, the job modules take DataFrames and paths, and ``queries`` binds them to a folder of landed tables.
A query that writes files puts them in ``out_dir``, by default a new scratch folder. Where a job's real input is a
folder of files, its query first restores those files, unchanged, from the landed table. A ``.sql`` file states the
result of the query of the same name in DuckDB's dialect, as a second opinion for the tests.
"""
