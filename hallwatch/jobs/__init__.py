"""Jobs that persist their results. Each run is atomic and idempotent.

Functions that take ``(spark, data_dir, output_dir)`` run a job and return its stored output. Without an
``output_dir``, the job does a trial run in a scratch directory that lasts for the lifetime of the application.
"""
