"""tradewind: price-series preparation, forecasting and trading analytics on Spark.

The package turns raw daily market files, trade feeds, strategy signal logs,
forecast logs and agent experience logs into cleaned series, look-back samples,
forecast scores, backtest ledgers and profit reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so it
composes with ``df.transform`` and runs partitioned across a cluster.

Subpackages
-----------
sources     reading raw tables, writing and reading prepared datasets and models
functions   column expressions (parsing, keyed random draws, RL formulas)
operators   batch operators over DataFrames
streaming   Structured Streaming jobs over the trade feed
models      recurrent forecaster and Q-network trained data-parallel on Spark
plans       ready-made jobs that read the raw tables and return a result
"""

__version__ = "0.1.0"
