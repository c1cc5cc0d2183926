"""quoteflow: sales-funnel analytics on Spark DataFrames.

The library mirrors a versioned quote-to-cash database into bronze, silver and gold layers,
audits and conforms the data, builds a star schema of quotes, sales, commissions,
installments, follow-ups and month-end funnel positions, gates every layer against the one
before and answers funnel questions (conversion, margin, rankings, year-over-year).

Every operator takes DataFrames and parameters and returns a DataFrame; only the sinks in
``quoteflow.sources.publish`` and ``quoteflow.sources.ingest`` write files.
"""

__version__ = "0.1.0"
