SELECT * FROM decile_class
