SELECT * FROM {cleaning_audit}
