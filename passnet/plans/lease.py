"""Lease-based locking for exclusive access to a lake."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from passnet.sources.storage import VersionLog, guarded

log = logging.getLogger(__name__)


class LakeBusy(RuntimeError):
    """Raised on timeout while waiting for another run to release the lease."""


class LeaseLost(RuntimeError):
    """Raised when the lease was not renewed in time, so another run may hold it."""


@contextmanager
def exclusive(
    spark: SparkSession,
    folder: str,
    lease_seconds: float = 120,
    wait_seconds: float = 3600,
) -> Iterator[None]:
    """Hold an exclusive cross-process lock on ``folder`` for the duration of the block.

    A heartbeat thread renews a short lease, so the lock expires automatically if the run is killed. Once
    the lease is lost, every attempt to publish a table or acknowledge a batch raises ``LeaseLost``.
    """
    lease_log = VersionLog(spark, f"{folder}/lease")
    version = _acquire(lease_log, lease_seconds, wait_seconds)
    if version is None:
        raise LakeBusy(folder)
    stop_event, expires_at = threading.Event(), lease_log.current()[1]["expires"]

    def renew(new_expires_at: float) -> None:
        nonlocal version, expires_at
        try:
            lease_log.publish(version + 1, {"expires": new_expires_at})
            version, expires_at = version + 1, new_expires_at
        except FileExistsError:
            expires_at = 0
        except Py4JError:
            log.exception("the lease on %s could not be renewed this time", folder)

    def run_heartbeat() -> None:
        while expires_at and not stop_event.wait(lease_seconds / 3):
            renew(time.time() + lease_seconds)
        renew(0)

    def require_lease() -> None:
        if time.time() >= expires_at:
            raise LeaseLost(folder)

    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        with guarded(require_lease):
            yield
    finally:
        stop_event.set()
        heartbeat_thread.join()


def _acquire(
    lease_log: VersionLog, lease_seconds: float, wait_seconds: float
) -> int | None:
    deadline = time.monotonic() + wait_seconds
    while True:
        version, lease = lease_log.current()
        if lease is None or lease["expires"] < time.time():
            with suppress(FileExistsError):
                lease_log.publish(version + 1, {"expires": time.time() + lease_seconds})
                return version + 1
        if time.monotonic() >= deadline:
            return None
        time.sleep(lease_seconds / 30)
