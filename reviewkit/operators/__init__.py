"""DataFrame operators: cleaning, summaries, rankings, lookups, payloads, requests."""
