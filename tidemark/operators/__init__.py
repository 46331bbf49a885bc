"""Pure DataFrame -> DataFrame operators: flattening, filters, reports, star
counts, data-quality checks, sketches and ingest parsing."""
