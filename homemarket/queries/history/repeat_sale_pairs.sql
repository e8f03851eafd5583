SELECT * FROM {resales}
