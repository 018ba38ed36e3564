"""Temporarily override Spark session configuration in a test."""

from contextlib import contextmanager


@contextmanager
def configured(spark, settings):
    """Apply ``settings`` within a ``with`` block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
