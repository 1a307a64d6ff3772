"""Batch jobs and reports, organized by pipeline stage.

Modules contain two kinds of function. Most are composable DataFrame transformations.
The named queries take ``(spark, input_dir)``; those that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
