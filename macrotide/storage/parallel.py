"""Run independent Spark actions concurrently."""

import contextlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextlib.contextmanager
def queues(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(queue, action, *args)`` and wait for all submitted actions on exit.

    Each queue runs its actions in order. Queues run concurrently and inherit the caller's job group.
    """
    with contextlib.ExitStack() as stack:
        workers = defaultdict(lambda: stack.enter_context(ThreadPoolExecutor(1)))

        def submit(queue: Hashable, action: Callable, *args) -> Future:
            return workers[queue].submit(
                inheritable_thread_target(spark)(action), *args
            )

        yield submit
