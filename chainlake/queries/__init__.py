"""Built-in queries: functions that take a session and an input directory and return a DataFrame.

They apply the library's operators and jobs to the tables in ``chainlake.sources.tables``. Queries
that run a job do so in a temporary lake in the shared scratch space, and return the job's output.
"""
