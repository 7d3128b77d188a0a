"""Jobs over a folder of cohort tables: each takes (spark, base) and returns a DataFrame."""
