"""Labels the messages of a topic with a saved activity classifier, as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionframe.functions.grammar import AXIS_FIELDS
from motionframe.operators import messages as msg
from motionframe.operators.features import is_finite


def labelled_stream(messages: DataFrame, model_path: str) -> DataFrame:
    """topic, partition, offset, the activity as written and the predicted one, for each valid line with finite axes."""
    typed = msg.typed_messages(messages, ("topic",), guard_axes=False).where("is_valid")
    for axis in AXIS_FIELDS:
        typed = typed.where(is_finite(F.col(axis)))
    return PipelineModel.load(model_path).transform(typed).select("topic", "partition", "offset", "activity", "predicted")


def start_labelling(
    messages: DataFrame, model_path: str, out: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = 10
) -> StreamingQuery:
    """Append labelled messages to the Parquet table ``out``.

    The checkpoint records which messages are done, and the table's own log which files count, so a
    stop and resume labels no message twice.
    """
    writer = labelled_stream(messages, model_path).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
