"""Data I/O: message sources and sinks, table storage and the data lake directory layout."""
