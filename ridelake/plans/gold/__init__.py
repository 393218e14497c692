"""The gold layer: directory tables, summaries and analyses built on the silver tables."""
