"""Scoring a stream of prediction requests with a saved station model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.models import predict_delay
from delaylake.sinks.layers import append_stream


def predict_stream(
    model: PipelineModel, requests: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append one prediction per request; the model is loaded once by the caller and reused."""
    scored = predict_delay(model, requests.select("request_id", "num_events"))
    return append_stream(scored, out_path, checkpoint, trigger)
