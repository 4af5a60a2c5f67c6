"""Streaming jobs. Each has a ``Settings`` class and a ``run(spark, settings)`` entry point."""
