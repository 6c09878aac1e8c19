"""Jobs: each public function takes (spark, data folder) and returns a DataFrame."""
