"""barlake: a PySpark engine for an A-share market-data lake."""
