SELECT column_name, issue, affected_rows FROM {cleaning_audit} WHERE dataset = 'sold' AND issue = 'unreadable_date'
