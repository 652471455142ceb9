"""The jobs: normalisation, staging, facts, marts, quality checks and market analytics."""
