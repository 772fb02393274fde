"""DataFrame operators: decode, baseline and scoring, analyses, reports, quality checks, deliveries."""
