"""Table access, CSV ingest, the raw scrape feed and versioned publishing."""
