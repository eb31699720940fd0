"""cartwise: customer purchase analytics on Spark DataFrames.

From a table of purchased product lines the library builds baskets, profiles
sales, measures recency, frequency and spend per customer, groups customers
into ordered segments, derives seasonal and purchase-rhythm features, forecasts
each customer's next purchase, and scores, checks and exports forecasts.

Every operator is a function from DataFrames to a DataFrame; nothing is
computed until an action runs, so Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
