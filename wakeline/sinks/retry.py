"""Retry failed writes with exponential backoff."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

Result = TypeVar("Result")

WRITE_RETRIES = 3
_INITIAL_BACKOFF_SECONDS = 0.2

# Error message substrings indicating that the query or job was cancelled. These are not retried.
_CANCELLATION_MARKERS = (
    "InterruptedException",
    "ClosedByInterruptException",
    "SPARK_JOB_CANCELLED",
)

logger = logging.getLogger(__name__)


def with_retries(
    write_fn: Callable[[], Result], max_retries: int = WRITE_RETRIES
) -> Result:
    """Call ``write_fn``, retrying up to ``max_retries`` times with exponential backoff."""
    for attempt in range(max_retries):
        try:
            return write_fn()
        except (OSError, Py4JJavaError, PySparkException) as exc:
            if any(marker in str(exc) for marker in _CANCELLATION_MARKERS):
                raise
            logger.warning(
                "Write failed; retry %d of %d", attempt + 1, max_retries, exc_info=True
            )
            time.sleep(_INITIAL_BACKOFF_SECONDS * 2**attempt)
    return write_fn()
