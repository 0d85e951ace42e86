"""DataFrame -> DataFrame operators: events, windows, ranking, shares, latency, logs, boards."""
