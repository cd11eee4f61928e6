"""Batch jobs that process stored or replayed message topics."""

from pyspark.sql import DataFrame

from fleetbeat.operators import messages
from fleetbeat.operators.alerts import filter_new_alerts
from fleetbeat.plans.reuse import cached
from fleetbeat.sources.tables import AppendTable, publish


def quarantine_messages(
    ping_messages: DataFrame, alert_messages: DataFrame, path: str
) -> DataFrame:
    """Write and return undecodable ping and alert messages with their payload and reject reason."""
    rejected_pings = messages.get_rejected_messages(
        messages.decode_pings(ping_messages), "pings"
    )
    rejected_alerts = messages.get_rejected_messages(
        messages.decode_alerts(alert_messages), "alerts"
    )
    return publish(rejected_pings.unionByName(rejected_alerts), path)


def merge_alert_topic(
    alert_messages: DataFrame, history: AppendTable, quarantine_path: str
) -> str:
    """Append replayed alerts that are not yet in the history, and return the new batch's name.

    The batch is committed atomically, so the merge is idempotent.
    """
    with cached(messages.decode_alerts(alert_messages)) as decoded:
        publish(messages.get_rejected_messages(decoded, "alerts"), quarantine_path)
        return history.append(
            filter_new_alerts(messages.get_accepted_alerts(decoded), history.read())
        )
