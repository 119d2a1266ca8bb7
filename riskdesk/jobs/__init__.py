"""Table-level jobs: each takes (spark, base_dir), reads the Parquet tables below
base_dir and returns the result DataFrame of one report or stage."""
