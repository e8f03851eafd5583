SELECT * FROM {missing_values}
