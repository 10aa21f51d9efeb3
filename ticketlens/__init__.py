"""ticketlens: Spark-native analytics for bus-ticket sales.

From a raw purchase feed the library cleans and deduplicates purchases, groups
customers into behavioural segments, finds each segment's peak selling hours,
scores carrier-route openings, estimates conversion gains, finds routes bought
together, and turns stored report tables into display-ready KPI tables.

Every operator is a function from DataFrames to a DataFrame built with the
DataFrame API, so Catalyst plans it and nothing but a tiny, bounded result ever
reaches the driver.
"""

__version__ = "0.1.0"
