SELECT * FROM stations WHERE status = 'Inactive'
