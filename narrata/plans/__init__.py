"""Jobs over the data tables; each query function takes (spark, data folder)."""
