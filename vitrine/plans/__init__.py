"""Named jobs. Each takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` under their declared schemas, and returns a DataFrame."""
