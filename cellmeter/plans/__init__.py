"""Batch jobs. Each module has a ``Settings`` class and a ``run(spark, settings)`` entry point."""
