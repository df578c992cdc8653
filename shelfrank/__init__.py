"""shelfrank: daily best-seller reports for a retail chain, built on Spark DataFrames.

The library turns raw till lines and per-store price files into priced daily
facts, then ranks products per store and chain-wide, by units sold and by
turnover, for one day and for a trailing period. Every transform is a plain
DataFrame-to-DataFrame function; only validation, sinks and the daily jobs in
``shelfrank.plans`` run Spark actions.
"""

__all__ = ["schemas"]
