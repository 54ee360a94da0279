SELECT * FROM percentile_class
