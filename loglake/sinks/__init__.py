"""Writers: partitioned Parquet tables and files written into lake folders by executors."""
