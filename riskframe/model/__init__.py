"""Store, score, inspect and export fitted tree ensembles."""
