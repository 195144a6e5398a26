"""salescast: sales analytics on Spark.

Cleans and aggregates order history, forecasts monthly product volume and
per-customer demand, trains and applies deal-closure models, scores sentiment and
sales leads over tables of texts, recordings and hosted-model replies, and keeps
master tables and models current as uploads arrive.
"""

__version__ = "0.1.0"
