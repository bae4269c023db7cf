"""Writers of the job outputs (Parquet folders or Kafka topics)."""
