"""DataFrame-to-DataFrame operators: consent gates, alignment, summaries, audits, sketches."""
