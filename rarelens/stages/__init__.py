"""Pipeline stages from file ingestion to model evaluation. Each publishes its outputs atomically to a target."""
