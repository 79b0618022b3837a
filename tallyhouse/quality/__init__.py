"""Data quality checks that reconcile the warehouse layers with each other and with their audit records."""
