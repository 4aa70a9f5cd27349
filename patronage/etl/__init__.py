"""ETL from raw customers and transactions to the clean tables used by all downstream analysis."""
