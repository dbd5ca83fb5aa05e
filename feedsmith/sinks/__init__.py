"""Writers: JSON Lines export, partitioned catalog table, JDBC and raw landing."""
