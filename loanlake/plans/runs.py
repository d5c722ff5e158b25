"""Run identity: the clock and batch id a job stamps on its rows."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class RunStamp:
    """One job run: a UTC instant and a batch id, constant on every row."""

    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
