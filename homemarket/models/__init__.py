"""Statistical models of homes and markets. They take typed DataFrames and process the sales data on Spark."""
