"""Metadata that identifies a job run and links its document, log entries and model."""

import secrets
import time
from dataclasses import dataclass, field
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

from pairgauge.spec import LinkageSpec

TIME_STAMP_FORMAT = "%Y-%m-%dT%H:%M:%S"
UTC = "UTC"


def now_millis() -> int:
    return time.time_ns() // 1_000_000


def time_fields(epoch_millis: int, time_zone: str = UTC) -> dict[str, str | int]:
    """Return the timestamp, time zone and epoch millis fields used in documents and log entries."""
    timestamp = datetime.fromtimestamp(epoch_millis // 1000, ZoneInfo(time_zone))
    return {
        "time_stamp": timestamp.strftime(TIME_STAMP_FORMAT),
        "time_zone": timestamp.tzname(),
        "date_time_millis": epoch_millis,
    }


@dataclass(frozen=True)
class Run:
    """A single job run for a linkage spec. Ids are random, so no shared counter is needed."""

    spec: LinkageSpec
    methodology: str | None = None
    time_zone: str = UTC
    run_id: int = field(default_factory=lambda: secrets.randbits(63))
    started_millis: int = field(default_factory=now_millis)

    @property
    def start_fields(self) -> dict[str, str | int]:
        return time_fields(self.started_millis, self.time_zone)

    @property
    def utc_month(self) -> str:
        """The run's UTC start month, used as its partition in the store."""
        return f"{datetime.fromtimestamp(self.started_millis // 1000, ZoneInfo(UTC)):%Y-%m}"

    def id_for(self, key_col: str) -> Column:
        """Hash the run id and ``key_col`` into a document id, for runs with multiple documents."""
        return xxhash64(lit(self.run_id), key_col)
