"""Export of the JSON payload for the dashboard's bar chart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickermood.sources.tables import Table

PAYLOAD_SCHEMA = (
    "ticker array<string>, sentiment_score array<double>, count array<bigint>, "
    "border_colour array<string>, background_colour array<string>"
)


def publish_payload(payload: DataFrame, destination: str) -> DataFrame:
    """Write a single-row payload as one JSON object and read it back.

    Each export is published atomically as a new folder ``<destination>/write=<number>``, so a client polling
    for the highest number never reads a partial document.
    """
    export_table = Table(
        payload.sparkSession,
        destination,
        PAYLOAD_SCHEMA,
        compact_after=1,
        file_format="json",
    )
    export_table.replace(payload)
    return export_table.read()
