"""Jobs that prepare training text: deduplication, scoring, scanning, extraction, mixing, encoding."""
