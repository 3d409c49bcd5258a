"""DataFrame-to-DataFrame operators: stamping, alignment, change capture, merge,
reconciliation and data-quality reports."""
