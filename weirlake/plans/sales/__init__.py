"""The sales domain: message ingestion into the raw and trusted tables, and the datasets derived from them."""
