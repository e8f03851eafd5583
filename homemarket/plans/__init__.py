"""Pipeline jobs. Each takes input and output locations, applies operators, and writes datasets and a report.

    exports -> ingest -+-> profile -> enrich
                       +-> clean -+-> features -> outliers
                                  +-> market_summary

``end_to_end`` chains the jobs into resumable pipelines, and ``incremental`` applies batch updates to stored tables.
"""
