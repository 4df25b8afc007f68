"""Fan-out of scored rows to channels, and alert e-mail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_SUBJECT = "Fraud Alert"
NO_DATA_TEXT = "No data received"


def route_predictions(scored: DataFrame, prediction: str = "prediction") -> tuple[DataFrame, DataFrame]:
    """(results, alerts): every row goes to results; rows predicted 1 also go to alerts.

    Routing is decided row by row, never by another row of the same batch.
    """
    return scored, scored.where(F.col(prediction) == 1)


def format_alerts(messages: DataFrame, sender: str, recipient: str, text: str = "text") -> DataFrame:
    """E-mail rows for alert messages: fixed subject, given addresses, the message text as body.

    An empty or missing text becomes `No data received`.
    """
    body = F.coalesce(F.nullif(F.col(text), F.lit("")), F.lit(NO_DATA_TEXT))
    return messages.select(
        "message_id",
        F.lit(sender).alias("sender"),
        F.lit(recipient).alias("recipient"),
        F.lit(ALERT_SUBJECT).alias("subject"),
        body.alias("text"),
    )
