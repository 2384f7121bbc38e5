"""Fault injection helpers that fail a job immediately before or after a write commits."""

from contextlib import suppress
from itertools import count
from unittest.mock import patch

from pyspark.errors import PySparkException

from cabcast.sources import outputs

_write = outputs._write


class InjectedFailure(Exception):
    pass


def stop_before_commit(table_name, after=0):
    """Allow ``after`` writes to the table, then fail the next write's last task and raise ``InjectedFailure``."""

    def write_with_failing_task(df, *args, **kwargs):
        failing_df = df.sparkSession.range(1, numPartitions=1).filter(
            "raise_error('made up for the test') IS NULL"
        )
        with suppress(PySparkException):
            _write(
                df.unionByName(failing_df.select(), allowMissingColumns=True),
                *args,
                **kwargs,
            )

    return _inject_write_failure(table_name, after, write_with_failing_task)


def stop_after_commit(table_name, after=0):
    """Allow ``after`` writes to the table, then raise ``InjectedFailure`` once the next write has committed."""
    return _inject_write_failure(table_name, after, _write)


def _inject_write_failure(table_name, after, final_write):
    write_counter = count()

    def write_or_fail(df, path, *args, **kwargs):
        if f"/{table_name}" in path and next(write_counter) >= after:
            final_write(df, path, *args, **kwargs)
            raise InjectedFailure(table_name)
        _write(df, path, *args, **kwargs)

    return patch.object(outputs, "_write", write_or_fail)
