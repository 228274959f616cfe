"""Entry points ``job(spark, data_dir)``: read stored tables from a folder, run one plan."""
