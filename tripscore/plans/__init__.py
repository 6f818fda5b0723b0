"""End-to-end plans: request resolution, recommendations, reports, data quality and ingestion."""
