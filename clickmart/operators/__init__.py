"""DataFrame-to-DataFrame operators: core enrichment, purchase detection,
marts, dashboard datasets, data-quality reports and approximate summaries."""
