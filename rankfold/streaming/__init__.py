"""Structured Streaming jobs that incrementally update the study's tables.

No watermarks are used because corrections can arrive years late and must never be dropped. Each job produces
the same table as its batch counterpart, regardless of arrival order, micro-batch boundaries or restarts.
"""

from rankfold.streaming.deliveries import read_deliveries
from rankfold.streaming.feeds import maintain_returns, maintain_signals
from rankfold.streaming.forecasts import maintain_long_short, maintain_r2

__all__ = [
    "maintain_long_short",
    "maintain_r2",
    "maintain_returns",
    "maintain_signals",
    "read_deliveries",
]
