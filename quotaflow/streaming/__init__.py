"""Incremental ingestion (Structured Streaming) and month refresh jobs."""

from quotaflow.streaming.incremental import (
    StreamSpec,
    run_stream,
    staged_rows,
)
from quotaflow.streaming.refresh import refresh_months

__all__ = ["StreamSpec", "refresh_months", "run_stream", "staged_rows"]
