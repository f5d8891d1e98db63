"""Forum post jobs: export ingestion, text cleaning, term statistics and tag prediction."""
