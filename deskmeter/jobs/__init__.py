"""Batch jobs that persist their results.

Each job takes a `store` directory that must be accessible to all executors. Rerunning a job on the same store safely
resumes or repeats it. If no store is given, the job uses a directory under `spark.checkpoint.dir`.
"""
