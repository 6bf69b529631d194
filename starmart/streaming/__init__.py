"""Structured Streaming jobs over the re-export feed."""

from starmart.streaming.alerts import StuckLineMonitor, stuck_lines

__all__ = [
    "StuckLineMonitor",
    "stuck_lines",
]
