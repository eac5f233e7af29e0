"""Writers of logs and of tables maintained across runs."""
