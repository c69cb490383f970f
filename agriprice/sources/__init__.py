"""Sources and sinks: raw readers, table writers and the stats JSON object."""

from agriprice.sources.readers import (
    COMMODITY_MONTH_COLUMNS,
    MARKET_QUOTE_COLUMNS,
    OBSERVATION_COLUMNS,
    drop_tag_rows,
    read_commodity_months,
    read_market_quotes,
    read_observation_text,
    read_table,
    read_text_source,
    table_path,
)
from agriprice.sources.sinks import (
    STATS_SCHEMA,
    current_table,
    read_stage,
    read_stats_json,
    replace_table,
    write_stats_json,
    write_table,
)

__all__ = [
    "COMMODITY_MONTH_COLUMNS",
    "MARKET_QUOTE_COLUMNS",
    "OBSERVATION_COLUMNS",
    "STATS_SCHEMA",
    "current_table",
    "drop_tag_rows",
    "read_commodity_months",
    "read_market_quotes",
    "read_observation_text",
    "read_stage",
    "read_stats_json",
    "read_table",
    "read_text_source",
    "replace_table",
    "table_path",
    "write_stats_json",
    "write_table",
]
